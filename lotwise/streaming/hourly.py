"""Hourly and daily tables per car park, updated incrementally from streaming readings.

Readings can arrive arbitrarily late, so a streaming aggregation could never evict its state.
These streams are therefore stateless: each micro-batch is merged idempotently into the date
partitions that it affects.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.forecasting import previous_day_errors
from lotwise.operators.readings import (
    get_latest_per_hour,
    filter_valid_car_readings,
    with_reading_date,
)
from lotwise.sources.tables import write_table
from lotwise.streaming.running import StreamTarget

_HOURLY_SCHEMA = (
    "carpark_id string, hour_start timestamp_ntz, last_timestamp timestamp_ntz, "
    "available_lots int, reading_date date"
)
_BASELINE_ERROR_SCHEMA = "carpark_id string, reading_date date, hours_scored int, error_sum bigint, rmse double"


def _merge_batch(target: StreamTarget, batch_df: DataFrame) -> list[date]:
    """Upsert a micro-batch into ``latest_per_hour`` and return the affected dates."""

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        previous_df = existing_df.withColumnRenamed("last_timestamp", "timestamp").drop(
            "hour_start"
        )
        return get_latest_per_hour(
            previous_df.unionByName(updates_df.select(*previous_df.columns)),
            by_day=True,
        )

    hourly_table = target.writable("latest_per_hour", _HOURLY_SCHEMA, "reading_date")
    readings_df = with_reading_date(filter_valid_car_readings(batch_df))
    affected_partitions = hourly_table.upsert(readings_df, merge_latest, arranged=True)
    return [partition.reading_date for partition in affected_partitions]


def start_latest_per_hour(readings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each car park's latest valid reading per clock hour in ``latest_per_hour``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _merge_batch(target, batch_df)

    return target.start(readings, process_batch)


def read_latest_per_hour(target: StreamTarget) -> DataFrame:
    """Read the current hourly lookup table."""
    return target.read("latest_per_hour", _HOURLY_SCHEMA).drop("reading_date")


def start_baseline_error(readings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the error of the hourly previous-day baseline forecast in ``daily_errors``.

    A change to one day affects its own errors and the next day's, so only those are recomputed.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changed_dates = set(_merge_batch(target, batch_df))
        dates_to_score = changed_dates | {
            day + timedelta(days=1) for day in changed_dates
        }
        dates_to_read = dates_to_score | {
            day - timedelta(days=1) for day in dates_to_score
        }
        hourly_df = target.read("latest_per_hour", _HOURLY_SCHEMA).filter(
            col("reading_date").isin(dates_to_read)
        )
        errors_df = previous_day_errors(hourly_df).filter(
            col("reading_date").isin(dates_to_score)
        )
        path = f"{target.folder}/daily_errors"
        write_table(errors_df, path, ["reading_date"], mode="replace_partitions")

    return target.start(readings, process_batch)


def read_baseline_error(target: StreamTarget) -> DataFrame:
    """Read the current daily baseline errors."""
    return target.read("daily_errors", _BASELINE_ERROR_SCHEMA)
