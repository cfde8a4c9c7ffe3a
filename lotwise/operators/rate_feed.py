"""Update the rate sheet from the detailed rate documents that URA publishes daily."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from lotwise.functions.parsing import (
    parse_json_object,
    timestamp_from_filename,
    whole_number,
)
from lotwise.operators.feeds import latest_deliveries
from lotwise.operators.joins import repartition_small_input, lookup_join
from lotwise.operators.ordering import first_per_key, add_row_numbers
from lotwise.operators.tariffs import with_parsed_tariff_fields
from lotwise.schemas import DETAILED_RATE_DOCUMENT, TARIFFS
from lotwise.workspace import materialize

# Maps each day type in the rate sheet to its JSON key prefix in the documents.
_KEY_PREFIXES = {"Weekday": "weekday", "Saturday": "satday", "Sunday": "sunPH"}
_SLOT_KEYS = [
    "carpark_code",
    "vehicle_category",
    "rate_day",
    "start_second",
    "end_second",
    "unit_minutes",
]


def parse_published_rates(documents: DataFrame) -> DataFrame:
    """Parse successful polls into materialized rate sheet rows, one per entry and day type.

    Each row has its ``poll`` timestamp, parsed tariff fields, and a rejection ``reason`` if invalid.
    """
    document = col("document")
    is_successful = document["Error"].isNull() & (document["Status"] == "Success")

    def build_day_rate(rate_day: str, prefix: str):
        minutes = regexp_extract(f"{prefix}Min", r"\A(\d+) mins\z", 1)
        return struct(
            lit(rate_day).alias("rate_day"),
            col(f"{prefix}Rate").alias("rate_first"),
            whole_number(minutes).alias("duration_minutes_first"),
        )

    rows = (
        repartition_small_input(latest_deliveries(documents))
        .withColumn(
            "document", parse_json_object(col("payload"), DETAILED_RATE_DOCUMENT)
        )
        .select("file_name", inline(when(is_successful, document["Result"])))
        .select(
            "file_name",
            timestamp_from_filename(col("file_name")).alias("poll"),
            col("ppCode").alias("carpark_code"),
            lit("ura").alias("source_sys"),
            col("vehCat").alias("vehicle_category"),
            col("startTime").alias("time_start_standardized"),
            col("endTime").alias("time_end_standardized"),
            inline(array(*(build_day_rate(*item) for item in _KEY_PREFIXES.items()))),
        )
        .dropna(how="all", subset=["rate_first", "duration_minutes_first"])
    )
    reason = expr("""CASE WHEN poll IS NULL THEN 'no_time'
                WHEN carpark_code IS NULL OR vehicle_category IS NULL THEN 'unnamed'
                ELSE reason END""")
    return materialize(
        with_parsed_tariff_fields(rows).withColumn("reason", reason), "published-rates"
    )


def get_latest_rates(published_rates: DataFrame) -> DataFrame:
    """Return one valid row per slot from each car park's latest poll that has valid rows.

    A poll may span several files. Slots are deduplicated by keeping the highest rate.
    """
    valid_rates = published_rates.filter(col("reason").isNull())
    latest_polls = valid_rates.groupBy("carpark_code").agg(F.max("poll").alias("poll"))
    tiebreakers = ["rate_first", "time_start_standardized", "time_end_standardized"]
    latest_rates = lookup_join(
        valid_rates, latest_polls, ["carpark_code", "poll"], "left_semi"
    )
    return materialize(
        first_per_key(latest_rates, _SLOT_KEYS, [desc("rate"), *tiebreakers]),
        "current-rates",
    )


def _mark_replaced(rate_sheet: DataFrame, rates: DataFrame) -> DataFrame:
    updated_sites = rates.select(
        "carpark_code", "source_sys", lit(True).alias("replaced")
    ).distinct()
    return lookup_join(
        rate_sheet, updated_sites, ["carpark_code", "source_sys"]
    ).fillna(False, "replaced")


def update_rate_sheet(rate_sheet: DataFrame, rates: DataFrame) -> DataFrame:
    """Replace each updated car park's URA rows with ``get_latest_rates`` output, using new IDs."""
    (max_id,) = rate_sheet.agg(zeroifnull(F.max("tariff_id"))).first()
    new_rows = add_row_numbers(rates, _SLOT_KEYS).withColumn(
        "tariff_id", col("position") + max_id
    )
    unchanged_rows = _mark_replaced(rate_sheet, rates).filter("NOT replaced")
    return unchanged_rows.unionByName(new_rows, allowMissingColumns=True).select(
        *TARIFFS.names
    )


def diff_rates(rate_sheet: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare the highest rate before and after the update for each slot it replaces or adds."""
    replaced_rows = with_parsed_tariff_fields(
        _mark_replaced(rate_sheet, rates).filter("replaced")
    )
    comparable_rows = replaced_rows.filter(col("reason").isNull()).dropna(
        subset=_SLOT_KEYS
    )
    old_rates = comparable_rows.groupBy(_SLOT_KEYS).agg(F.max("rate").alias("old_rate"))
    change_type = expr(
        """CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'withdrawn'
                WHEN old_rate = new_rate THEN 'unchanged' ELSE 'repriced' END"""
    )
    new_rates = rates.select(*_SLOT_KEYS, col("rate").alias("new_rate"))
    return old_rates.join(new_rates, _SLOT_KEYS, "full").withColumn(
        "change", change_type
    )
