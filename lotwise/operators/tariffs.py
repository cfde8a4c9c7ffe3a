"""Normalize the manually compiled rate sheet into typed time slots by day of week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lead,
    lit,
    min_by,
    posexplode,
    when,
)

from lotwise.functions.parsing import (
    parse_json_object,
    money,
    parse_second_of_day,
    timestamp_from_filename,
)
from lotwise.operators.feeds import latest_deliveries
from lotwise.operators.joins import lookup_join
from lotwise.operators.ordering import first_per_key, add_row_numbers
from lotwise.schemas import RATE_DOCUMENT, TARIFFS

SECONDS_PER_DAY = 86400
LAST_SECOND = SECONDS_PER_DAY - 1

# Rate sheet codes: the vehicle categories that include cars, and two sentinel billing units.
CAR_CATEGORIES = ("Car", "All")
PER_ENTRY_UNIT_MINUTES = 9999
NIGHT_CAP_UNIT_MINUTES = 510

# Maps each source system's rate_day values to days of the week (Monday = 0). LTA values match by
# prefix, e.g. weekdays_2. HDB bills Saturday at the Sunday rate.
DAYS_OF_WEEK_BY_RATE_DAY = {
    "lta": {"weekdays": [0, 1, 2, 3, 4], "saturday": [5], "sunday": [6]},
    "ura": {"Weekday": [0, 1, 2, 3, 4], "Saturday": [5], "Sunday": [6]},
    "hdb": {
        "All Days": [0, 1, 2, 3, 4, 5, 6],
        "Weekday": [0, 1, 2, 3, 4],
        "Sunday": [5, 6],
    },
}

SLOT_COLUMNS = (
    "tariff_id",
    "carpark_code",
    "source_sys",
    "rate_day",
    "start_second",
    "end_second",
    "rate",
    "unit_minutes",
    "open_ind",
    "free_parking",
    "night_parking",
)


def is_car_tariff() -> Column:
    """Return whether a tariff applies to cars."""
    return col("vehicle_category").isin(*CAR_CATEGORIES)


def with_parsed_tariff_fields(tariffs: DataFrame) -> DataFrame:
    """Add parsed time, rate and billing unit columns, plus a ``reason`` if any is invalid."""
    separator = when(col("source_sys") == "ura", ".").otherwise(":")
    parsed_cols = {
        "start_second": parse_second_of_day(col("time_start_standardized"), separator),
        "end_second": parse_second_of_day(col("time_end_standardized"), separator),
        "rate": money(col("rate_first")),
        "unit_minutes": col("duration_minutes_first"),
    }
    reason = expr(
        """CASE WHEN start_second IS NULL OR end_second IS NULL THEN 'unreadable_time'
                WHEN rate IS NULL THEN 'unreadable_rate'
                WHEN unit_minutes IS NULL OR unit_minutes < 0 THEN 'unreadable_unit' END"""
    )
    return tariffs.withColumns(parsed_cols).withColumn("reason", reason)


def _parse_car_tariffs(tariffs: DataFrame) -> DataFrame:
    """Parse car tariffs using the source system of each car park's first car tariff."""
    car_tariffs = tariffs.filter(is_car_tariff())
    source_systems = car_tariffs.groupBy("carpark_code").agg(
        min_by("source_sys", "tariff_id").alias("source_sys")
    )
    return with_parsed_tariff_fields(
        lookup_join(
            car_tariffs.drop("source_sys"), source_systems, "carpark_code", "inner"
        )
    )


def normalize_tariffs(tariffs: DataFrame) -> DataFrame:
    """Convert car tariffs to typed slots, using the source system of each car park's first one.

    The URA night cap is excluded because it limits the total overnight charge and is not a slot.
    """
    is_night_cap = col("source_sys").eqNullSafe("ura") & (
        col("unit_minutes") == NIGHT_CAP_UNIT_MINUTES
    )
    return (
        _parse_car_tariffs(tariffs)
        .filter(col("reason").isNull() & ~is_night_cap)
        .select(*SLOT_COLUMNS)
    )


def find_invalid_tariffs(tariffs: DataFrame) -> DataFrame:
    """Return the car tariffs that ``normalize_tariffs`` cannot parse, with the reason."""
    return (
        _parse_car_tariffs(tariffs)
        .dropna(subset="reason")
        .select(*tariffs.columns, "reason")
    )


def explode_slots_by_day(slots: DataFrame) -> DataFrame:
    """Explode each slot into one row per applicable ``day_of_week``."""
    rate_day = col("rate_day")
    day_exprs = [
        when(
            (col("source_sys") == system)
            & (rate_day.startswith(name) if system == "lta" else rate_day == name),
            lit(days_of_week),
        )
        for system, day_mapping in DAYS_OF_WEEK_BY_RATE_DAY.items()
        for name, days_of_week in day_mapping.items()
    ]
    return slots.withColumn("day_of_week", explode(coalesce(*day_exprs)))


def split_overnight_slots(slots: DataFrame) -> DataFrame:
    """Split slots that cross midnight into evening (``piece`` 1) and morning (``piece`` 2) rows."""
    pieces = expr("sequence(1, IF(start_second > end_second, 2, 1))")
    return slots.withColumn("piece", explode(pieces)).withColumns(
        {
            "start_second": expr("IF(piece = 2, 0, start_second)"),
            "end_second": expr(
                f"IF(piece = 1 AND start_second > end_second, {LAST_SECOND}, end_second)"
            ),
        }
    )


def compute_tariff_coverage(slots: DataFrame) -> DataFrame:
    """Compute uncovered and overlapping slot minutes per car park and day of week.

    Start and end events are pre-aggregated by minute, limiting the sweep to 1,441 rows per day.
    """
    day_keys = ["carpark_code", "day_of_week"]
    slot_events = split_overnight_slots(explode_slots_by_day(slots)).selectExpr(
        *day_keys,
        "stack(2, start_second div 60, 1, (end_second + 1) div 60, -1) AS (minute, change)",
    )
    day_start_events = (
        slots.select("carpark_code")
        .distinct()
        .selectExpr(
            "*", "explode(sequence(0, 6)) AS day_of_week", "0L AS minute", "0 AS change"
        )
    )
    day_window = Window.partitionBy(*day_keys).orderBy("minute")
    gap_minutes = expr("IF(depth = 0, minutes, 0)")
    return (
        slot_events.unionByName(day_start_events)
        .groupBy(*day_keys, "minute")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0 OR minute = 0")
        .withColumns(
            {
                "depth": F.sum("change").over(day_window),
                "minutes": lead("minute", 1, 24 * 60).over(day_window) - col("minute"),
            }
        )
        .groupBy(*day_keys)
        .agg(
            F.sum(gap_minutes).cast("int").alias("uncovered_minutes"),
            F.sum(expr("IF(depth > 1, minutes, 0)"))
            .cast("int")
            .alias("overlap_minutes"),
            F.max(gap_minutes).cast("int").alias("longest_gap_minutes"),
        )
    )


def parse_published_charges(snapshots: DataFrame) -> DataFrame:
    """Flatten URA rate documents into rows with ``code``, raw ``charge`` and parsed ``rate``."""
    document = col("document")
    return (
        latest_deliveries(snapshots)
        .filter(col("feed") == "ura")
        .withColumn("document", parse_json_object(col("payload"), RATE_DOCUMENT))
        .select(
            "file_name",
            coalesce(timestamp_from_filename(col("file_name")), "landed_at").alias(
                "published"
            ),
            inline(when(document["Error"].isNull(), document["Result"])),
        )
        .withColumn("rate", money(col("charge")))
    )


def build_tariffs_from_charges(
    charges: DataFrame, unit_minutes: int = 30, first_id: int = 1
) -> DataFrame:
    """Build rate sheet rows from the latest valid charge for each car park.

    The documents specify no hours or billing unit, so each charge applies all day, per
    ``unit_minutes``, for all three URA ``rate_day`` values. IDs are sequential from ``first_id``.
    """
    latest_charges = first_per_key(
        charges.dropna(subset=["code", "rate"]),
        ["code"],
        [desc("published"), desc("file_name"), desc("rate")],
    )
    rate_days = list(DAYS_OF_WEEK_BY_RATE_DAY["ura"])
    exploded = add_row_numbers(latest_charges.select("code", "rate"), ["code"]).select(
        "*", posexplode(lit(rate_days)).alias("day", "rate_day")
    )
    column_exprs = {
        "tariff_id": first_id + (col("position") - 1) * len(rate_days) + col("day"),
        "carpark_code": col("code"),
        "source_sys": lit("ura"),
        "vehicle_category": lit("Car"),
        "rate_day": col("rate_day"),
        "rate_first": concat(lit("$"), col("rate").cast("string")),
        "duration_minutes_first": lit(unit_minutes),
        "time_start_standardized": lit("12.00 AM"),
        "time_end_standardized": lit("11.59 PM"),
    }
    return exploded.select(
        *(
            column_exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in TARIFFS
        )
    )
