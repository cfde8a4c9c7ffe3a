"""Price a one-hour stay per *pricing key*: a car park, ``tariff_day`` and ``arrival`` second.

Both rule sets take pricing keys joined to their day's tariff slots, as returned by
``pricing.join_tariff_slots``, and aggregate them to one row per key.

The **legacy** rules reproduce the prices quoted so far. They compare times of day only, so they
misprice many stays at night and apply the Sunday free period to every day. The **exact** rules
bill the actual overlap of the stay with each slot.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    max_by,
    when,
    zeroifnull,
)

from lotwise.functions.parsing import MONEY
from lotwise.operators.tariffs import (
    LAST_SECOND,
    PER_ENTRY_UNIT_MINUTES,
    SECONDS_PER_DAY,
)

STAY_SECONDS = 3600

# Legacy sentinel value for "no price".
NO_PRICE = Decimal("9999.00")

# The HDB free period: its label in the rate sheet, its hours, and the legacy price of a stay that
# begins half an hour before it.
FREE_PERIOD_LABEL = "SUN & PH FR 1PM-10.30PM"
FREE_FROM = 13 * 3600
FREE_UNTIL = 22 * 3600 + 1800
HALF_FREE_ARRIVAL = FREE_FROM - 1800
HALF_FREE_PRICE = Decimal("0.60")

# Charges are summed in cents, and only prorated charges are fractional. This tolerance absorbs
# their floating-point error, so that 1/3 + 1/6 of a cent rounds the same way as 1/2.
_CENT_TOLERANCE = 1e-7


def _is_system(source_system: str) -> Column:
    return col("source_sys") == source_system


def _slot_charge(units: Column) -> Column:
    """Return the slot's charge in cents for ``units``, billing each duplicate in the rate sheet."""
    return col("cents") * units * col("copies")


def _started_units(seconds: Column) -> Column:
    is_billable = (seconds > 0) & (col("unit_minutes") > 0)
    return when(is_billable, ceil(seconds / (col("unit_minutes") * 60.0))).otherwise(0)


def _billable_units(seconds: Column) -> Column:
    is_per_entry = (
        _is_system("lta")
        & (col("unit_minutes") == PER_ENTRY_UNIT_MINUTES)
        & (seconds > 0)
    )
    return when(is_per_entry, 1).otherwise(_started_units(seconds))


def _prorated_hourly_rate() -> Column:
    return expr("try_divide(cents * 60, unit_minutes)")


def _to_money(cents: Column) -> Column:
    rounded_cents = floor(zeroifnull(cents) + 0.5 + _CENT_TOLERANCE)
    return (rounded_cents * Decimal("0.01")).cast(MONEY)


def _legacy_overlap_seconds() -> Column:
    """Return the stay's overlap with a slot under the legacy LTA and URA rules; null if no match."""
    return expr(f"""CASE WHEN start_second > end_second AND arrival >= start_second
                   THEN {LAST_SECOND} - arrival
                 WHEN start_second > end_second AND departure <= end_second
                   THEN departure
                 WHEN start_second <= end_second
                  AND arrival < end_second AND departure > start_second
                   THEN least(departure, end_second) - greatest(arrival, start_second)
            END + IF(departure < arrival, {SECONDS_PER_DAY}, 0)""")


def _hdb_overlap_seconds() -> tuple[Column, Column]:
    """Return the stay's overlap with the parts of a slot before and after midnight."""
    same_day_end = f"IF(start_second > end_second, {LAST_SECOND}, end_second)"
    before_midnight = (
        f"least(departure, {same_day_end}) - greatest(arrival, start_second)"
    )
    after_midnight = (
        "IF(start_second > end_second, least(departure, end_second) - arrival, 0)"
    )
    return expr(f"greatest({before_midnight}, 0)"), expr(
        f"greatest({after_midnight}, 0)"
    )


def _first_slot_containing_stay(key_cols: Sequence[str]) -> Column:
    contains_stay = expr(
        "unit_minutes > 0 AND start_second <= end_second "
        "AND arrival >= start_second AND departure <= end_second"
    )
    return F.min(when(contains_stay, col("slot_order"))).over(
        Window.partitionBy(*key_cols)
    )


def _legacy_charge() -> Column:
    """Return one slot's contribution to the legacy price, in cents."""
    before_midnight, after_midnight = _hdb_overlap_seconds()
    return (
        when(
            _is_system("hdb"),
            _slot_charge(
                _started_units(before_midnight) + _started_units(after_midnight)
            ),
        )
        .when(
            _is_system("ura") & expr("slot_order = final_slot"), _prorated_hourly_rate()
        )
        .when(_is_system("ura") & expr("slot_order > final_slot"), 0)
        .otherwise(_slot_charge(_billable_units(col("seconds"))))
    )


def _hdb_rule() -> Column:
    """Return the first HDB rule that matches a pricing key's aggregated slots."""
    is_fully_free = (col("arrival") >= FREE_FROM) & (col("departure") <= FREE_UNTIL)
    return (
        when(col("closed"), "closed")
        .when(col("slots") == 0, "unknown")
        .when(expr("day_only AND (arrival < opens OR departure > closes)"), "night")
        .when(
            col("has_free") & (is_fully_free | (col("arrival") == HALF_FREE_ARRIVAL)),
            "free",
        )
        .when(col("covered") < STAY_SECONDS - 1, "uncovered")
        .otherwise("blocks")
    )


def compute_legacy_prices(
    joined_slots: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``source_sys``, ``rate`` and, for HDB, the applied ``rule`` for each pricing key.

    * LTA sums billing units (rounded up) and entry fees, and has no price if no slot matches.
    * URA sums billing units (rounded up) in slot order until a slot contains the whole stay. That
      slot is prorated and later ones are ignored. A stay that matches no slot is free.
    * HDB first checks for closure, a night parking ban and the free period, then sums billing units
      (rounded up), provided that the slots cover the full hour.
    """
    slot_order = col("slot_order")
    before_midnight, after_midnight = _hdb_overlap_seconds()
    is_first_slot = slot_order == 1
    totals = (
        joined_slots.withColumn(
            "departure", (col("arrival") + STAY_SECONDS) % SECONDS_PER_DAY
        )
        .withColumn("seconds", _legacy_overlap_seconds())
        .withColumn("final_slot", _first_slot_containing_stay(key_cols))
        .groupBy(*key_cols, "departure", "source_sys", "closed")
        .agg(
            _to_money(F.sum(_legacy_charge())).alias("total"),
            count(slot_order).alias("slots"),
            count("seconds").alias("matches"),
            F.sum((before_midnight + after_midnight) * col("copies")).alias("covered"),
            F.min("start_second").alias("opens"),
            max_by("end_second", slot_order).alias("closes"),
            bool_or(is_first_slot & (col("night_parking") == "NO")).alias("day_only"),
            bool_or(is_first_slot & (col("free_parking") == FREE_PERIOD_LABEL)).alias(
                "has_free"
            ),
        )
    )
    free_period_price = when(
        col("arrival") == HALF_FREE_ARRIVAL, HALF_FREE_PRICE
    ).otherwise(0)
    rate = (
        when(_is_system("lta") & (col("matches") > 0), col("total"))
        .when(_is_system("ura") & (col("slots") > 0), col("total"))
        .when(col("rule") == "blocks", col("total"))
        .when(col("rule") == "free", free_period_price)
        .otherwise(NO_PRICE)
    )
    return totals.withColumn("rule", when(_is_system("hdb"), _hdb_rule())).select(
        *key_cols, "source_sys", rate.cast(MONEY).alias("rate"), "rule"
    )


def compute_exact_prices(joined_slots: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``rate`` and ``rate_status`` for each pricing key, which must include ``free_day``.

    Slots recur daily, so the stay is compared with each slot's occurrence on the previous, current
    and next day. Coverage is tracked as a bitmask with one bit per minute of the stay.
    """
    day_offsets = lit([-SECONDS_PER_DAY, 0, SECONDS_PER_DAY])
    slot_end = f"end_second + IF(start_second > end_second, {SECONDS_PER_DAY}, 0)"
    overlaps = (
        joined_slots.withColumn("shift", explode(day_offsets))
        .withColumns(
            {
                "since": expr("greatest(arrival, shift + start_second)"),
                "until": expr(f"least(arrival + {STAY_SECONDS}, shift + {slot_end})"),
            }
        )
        .withColumn(
            "seconds", expr("IF(slot_order IS NULL, 0, greatest(until - since, 0))")
        )
    )
    seconds = col("seconds")
    free_seconds = expr(
        f"greatest(least(until, {FREE_UNTIL}) - greatest(since, {FREE_FROM}), 0)"
    )
    is_prorated = _is_system("ura") & (seconds == STAY_SECONDS)
    unit_based_charge = _slot_charge(_billable_units(seconds))
    charge = when(is_prorated, _prorated_hourly_rate() * col("copies")).otherwise(
        unit_based_charge
    )
    coverage_mask = expr(
        "shiftleft(shiftleft(1L, seconds div 60) - 1, (since - arrival) div 60)"
    )
    totals = overlaps.groupBy(*key_cols, "source_sys", "closed").agg(
        F.sum(charge).alias("full_price"),
        F.sum(_slot_charge(_started_units(seconds - free_seconds))).alias(
            "reduced_price"
        ),
        count("slot_order").alias("slots"),
        bit_count(bit_or(coverage_mask)).alias("minutes"),
        bool_or(col("free_parking") == FREE_PERIOD_LABEL).alias("has_free"),
    )
    status = (
        when(col("slots") == 0, "unknown")
        .when(_is_system("hdb") & col("closed"), "closed")
        .when(_is_system("hdb") & (col("minutes") < STAY_SECONDS // 60), "uncovered")
        .when(_is_system("lta") & (col("minutes") == 0), "uncovered")
        .otherwise("ok")
    )
    has_free_period = _is_system("hdb") & col("has_free") & col("free_day")
    price = when(has_free_period, col("reduced_price")).otherwise(col("full_price"))
    return totals.select(
        *key_cols,
        when(status == "ok", _to_money(price)).alias("rate"),
        status.alias("rate_status"),
    )
