"""Price one-hour stays against the tariff slots produced by ``normalize_tariffs``.

A price depends only on its pricing key: the car park, the half hour, and the day type (weekday,
Saturday or Sunday). Each distinct key is priced once, so a car park is joined to its slots at most
about 150 times, regardless of how many stays it has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    hour,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lotwise.functions.clock import (
    DEFAULT_HOLIDAYS,
    half_hour_of_week,
    is_holiday,
    round_to_half_hour,
)
from lotwise.operators.joins import (
    ROWS_PER_TASK,
    write_bucketed_table,
    lookup_join,
    spread,
)
from lotwise.operators.pricing_rules import (
    NO_PRICE,
    compute_exact_prices,
    compute_legacy_prices,
)
from lotwise.operators.tariffs import (
    DAYS_OF_WEEK_BY_RATE_DAY,
    SECONDS_PER_DAY,
    explode_slots_by_day,
)
from lotwise.workspace import materialize

_PRICING_KEYS = ("carpark_id", "tariff_day", "arrival")
_NO_TIME = -1

# No source system distinguishes between Monday to Friday, so all five use Friday as the tariff day.
_FRIDAY, _SUNDAY = 4, 6


def join_tariff_slots(pricing_keys: DataFrame, slots: DataFrame) -> DataFrame:
    """Left-join pricing keys to their car park's source system and their day's tariff slots.

    Duplicate slots in the rate sheet are merged into one row, with their count in ``copies``.
    ``slot_order`` ranks each day's slots by start time, end time and ``tariff_id``.
    """
    slots = slots.withColumnRenamed("carpark_code", "carpark_id")
    site_attributes = slots.groupBy("carpark_id", "source_sys").agg(
        bool_or(col("open_ind").eqNullSafe(False)).alias("closed")
    )
    day_keys = ["carpark_id", "tariff_day"]
    slot_cols = [
        "start_second",
        "end_second",
        "cents",
        "unit_minutes",
        "free_parking",
        "night_parking",
    ]
    day_window = Window.partitionBy(*day_keys).orderBy(
        "start_second", "end_second", "tariff_id"
    )
    day_slots = (
        explode_slots_by_day(slots)
        .filter(col("day_of_week") >= _FRIDAY)
        .withColumnRenamed("day_of_week", "tariff_day")
        .withColumn("cents", (col("rate") * 100).cast("long"))
        .groupBy(*day_keys, *slot_cols)
        .agg(count("*").alias("copies"), F.min("tariff_id").alias("tariff_id"))
        .select(
            *day_keys,
            *slot_cols,
            "copies",
            row_number().over(day_window).alias("slot_order"),
        )
    )
    return lookup_join(
        lookup_join(pricing_keys, site_attributes, "carpark_id"), day_slots, day_keys
    )


def _with_pricing_keys(stays: DataFrame, time: str) -> DataFrame:
    time_cols = {
        "rounded_start": round_to_half_hour(time),
        "_half": half_hour_of_week(time),
    }
    key_exprs = {
        "tariff_day": expr(
            f"nvl2(_half, greatest(_half div 48, {_FRIDAY}), {_NO_TIME})"
        ),
        "arrival": expr(f"nvl(_half % 48 * 1800, {_NO_TIME})"),
    }
    return stays.withColumns(time_cols).withColumns(key_exprs).drop("_half")


def _distinct_pricing_keys(
    keyed_stays: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return spread(keyed_stays.select(*key_cols).distinct(), *key_cols)


def price_stays(
    stays: DataFrame, slots: DataFrame, time: str = "start_ts"
) -> DataFrame:
    """Add ``rounded_start``, ``source_sys``, ``rate`` and ``rule`` under the legacy rules.

    The rate is ``NO_PRICE`` for stays that cannot be priced.
    """
    pricing_keys = _distinct_pricing_keys(
        _with_pricing_keys(stays, time), _PRICING_KEYS
    )
    return apply_price_list(
        stays,
        compute_legacy_prices(join_tariff_slots(pricing_keys, slots), _PRICING_KEYS),
        time,
    )


def build_price_list(sites: DataFrame, slots: DataFrame) -> DataFrame:
    """Precompute the legacy price for every pricing key of each ``carpark_id``."""
    tariff_days = lit([_NO_TIME, *range(_FRIDAY, _SUNDAY + 1)])
    half_hours = lit(list(range(0, SECONDS_PER_DAY, 1800)))
    arrivals = when(col("tariff_day") == _NO_TIME, lit([_NO_TIME])).otherwise(
        half_hours
    )
    site_days = sites.select("carpark_id", explode(tariff_days).alias("tariff_day"))
    # Join the slots before exploding days into half hours, so the exploded rows are never shuffled.
    joined_slots = join_tariff_slots(site_days, slots)
    repartitioned = spread(
        joined_slots, *site_days.columns, rows_per_task=ROWS_PER_TASK // 48
    )
    return compute_legacy_prices(
        repartitioned.withColumn("arrival", explode(arrivals)), _PRICING_KEYS
    )


def apply_price_list(
    stays: DataFrame, prices: DataFrame, time: str = "start_ts"
) -> DataFrame:
    """Like ``price_stays``, but a single join to ``build_price_list`` output. Supports streaming."""
    return (
        lookup_join(_with_pricing_keys(stays, time), prices, _PRICING_KEYS)
        .withColumn("rate", coalesce("rate", lit(NO_PRICE)))
        .drop("tariff_day", "arrival")
    )


def materialize_price_list(sites: DataFrame, slots: DataFrame) -> DataFrame:
    """Write the output of ``build_price_list`` to a bucketed table for ``price_batch``."""
    return write_bucketed_table(
        materialize(build_price_list(sites, slots), "prices"),
        "price-list",
        _PRICING_KEYS,
    )


def price_batch(
    stays: DataFrame, prices: DataFrame, time: str = "start_ts"
) -> DataFrame:
    """Price a batch from ``materialize_price_list`` output, shuffling only the prices it needs."""
    # Cast to the price list's types: a cast on its side would prevent a bucketed join.
    key_exprs = (col(name).cast(prices.schema[name].dataType) for name in _PRICING_KEYS)
    batch_keys = materialize(
        _with_pricing_keys(stays, time).select(*key_exprs).distinct(), "wanted-prices"
    )
    return apply_price_list(
        stays, prices.join(batch_keys, list(_PRICING_KEYS), "left_semi"), time
    )


def price_stays_exact(
    stays: DataFrame,
    slots: DataFrame,
    time: str = "start_ts",
    holidays: Sequence[date] = DEFAULT_HOLIDAYS,
) -> DataFrame:
    """Add ``rounded_start``, ``rate`` and ``rate_status`` under the exact rules.

    The rate is null unless the status is ``ok``. The other statuses are ``unknown``, ``closed`` and
    ``uncovered``.
    """
    is_free_day = (col("tariff_day") == _SUNDAY) | is_holiday("rounded_start", holidays)
    keyed_stays = _with_pricing_keys(stays, time).withColumn(
        "free_day", is_free_day.eqNullSafe(True)
    )
    key_cols = (*_PRICING_KEYS, "free_day")
    prices = compute_exact_prices(
        join_tariff_slots(_distinct_pricing_keys(keyed_stays, key_cols), slots),
        key_cols,
    )
    return (
        lookup_join(keyed_stays, prices, key_cols)
        .fillna("unknown", "rate_status")
        .drop(*key_cols[1:])
    )


def compare_price_modes(
    stays: DataFrame, slots: DataFrame, holidays: Sequence[date] = DEFAULT_HOLIDAYS
) -> DataFrame:
    """Summarize how often and by how much legacy and exact prices differ, by system and hour."""
    legacy_priced = price_stays(
        stays.dropna(subset="start_ts"), slots
    ).withColumnRenamed("rate", "old")
    legacy_rate = nullif(col("old"), lit(NO_PRICE))
    exact_rate = col("rate")
    return (
        price_stays_exact(legacy_priced, slots, holidays=holidays)
        .filter(col("source_sys").isin(*DAYS_OF_WEEK_BY_RATE_DAY))
        .groupBy("source_sys", hour("rounded_start").alias("hour"))
        .agg(
            count("*").alias("stay_count"),
            count_if(legacy_rate.eqNullSafe(exact_rate)).alias("same"),
            count_if(legacy_rate > exact_rate).alias("overcharged"),
            count_if(legacy_rate < exact_rate).alias("undercharged"),
            count_if(legacy_rate.isNotNull() & exact_rate.isNull()).alias("only_old"),
            count_if(legacy_rate.isNull() & exact_rate.isNotNull()).alias("only_new"),
            zeroifnull(F.sum(legacy_rate - exact_rate))
            .cast("decimal(20,2)")
            .alias("net_difference"),
        )
    )


def weekly_price_grid(sites: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the 48 legacy prices (00:00 to 23:30) per site and day of week, with min and max."""
    days_of_week = expr(
        f"sequence(IF(tariff_day = {_FRIDAY}, 0, tariff_day), tariff_day)"
    )
    rate = nullif(col("rate"), lit(NO_PRICE))
    rates_by_arrival = sort_array(collect_list(struct("arrival", "rate")))
    return (
        build_price_list(sites, slots)
        .filter(col("tariff_day") != _NO_TIME)
        .groupBy("carpark_id", "tariff_day")
        .agg(
            rates_by_arrival["rate"].alias("rates"),
            count(rate).cast("int").alias("priced"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
        )
        .withColumn("day_of_week", explode(days_of_week))
        .select("carpark_id", "day_of_week", "rates", "priced", "min_rate", "max_rate")
    )
