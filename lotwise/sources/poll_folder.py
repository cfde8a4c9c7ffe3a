"""Incrementally loaded readings, where a redelivered document replaces its previous rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    to_date,
    trunc,
)
from pyspark.sql.types import StructType

from lotwise.functions.parsing import timestamp_from_filename
from lotwise.operators.feeds import (
    POLL_FEEDS,
    parse_polls,
    poll_days,
    poll_readings,
    unusable_polls,
)
from lotwise.operators.joins import lookup_join
from lotwise.operators.readings import with_reading_date
from lotwise.schemas import AVAILABILITY, FACT_COLUMNS
from lotwise.sources.csv_files import write_csv
from lotwise.sources.partitioned import PartitionedTable
from lotwise.sources.tables import append_new_rows, read_table_or_empty, write_table
from lotwise.workspace import materialize

_PARTITION_COLUMNS = ["reading_date"]
_DELIVERY_KEY_COLUMNS = ["file_name", "delivery_id"]
# The delivery log is partitioned by the month in the file name, so a load scans only its months.
_DELIVERY_LOG_SCHEMA = (
    "file_name string, delivery_id bigint, days array<date>, month date"
)
_SENTINEL_DATE = date(1970, 1, 1)


class PollStore:
    """Manages the ``readings``, ``rejects`` and ``deliveries`` tables, with an optional prefix.

    ``readings`` is partitioned by date and holds exactly the rows of the latest delivery (highest
    ``delivery_id``) of each file name. If ``csv`` is set, the fact columns are also exported to the
    subdirectory of that name.

    Rows from new files are simply appended. ``deliveries`` logs the dates on which each file has
    rows, so a redelivery rewrites only those partitions. The log is written first, so a retry of
    an interrupted load finds its own files there and deletes any partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        prefix: str = "",
        csv: str | None = None,
    ) -> None:
        self._spark = spark
        self._paths = {
            name: f"{base_dir}/{prefix}{name}"
            for name in ("readings", "rejects", "deliveries")
        }
        self._schema = (
            StructType(list(AVAILABILITY))
            .add("file_name", "string")
            .add(*_PARTITION_COLUMNS, "date")
        )
        self.csv_folder = csv and f"{base_dir}/{csv}"

    def read(self) -> DataFrame:
        """Return the current readings, each with its source ``file_name``."""
        return read_table_or_empty(
            self._spark, self._paths["readings"], self._schema
        ).drop(*_PARTITION_COLUMNS)

    def load(self, snapshots_df: DataFrame, feeds: Sequence[str] = POLL_FEEDS) -> None:
        """Ingest delivered documents. Superseded deliveries do not affect the readings."""
        table = PartitionedTable(
            self._spark, self._paths["readings"], self._schema, _PARTITION_COLUMNS
        )
        polls_df = parse_polls(snapshots_df, feeds)
        incoming_df = with_reading_date(poll_readings(polls_df))
        latest_df = materialize(
            self._current_names(snapshots_df, poll_days(polls_df)), "names"
        )
        readings_df = lookup_join(
            incoming_df, latest_df.select("file_name"), "file_name", "left_semi"
        )

        log_entries_df = latest_df.filter("delivery_id IS DISTINCT FROM known_id")
        log_entries_df = log_entries_df.select(*_DELIVERY_KEY_COLUMNS, "days", "month")
        write_table(log_entries_df, self._paths["deliveries"], ["month"], mode="append")
        append_new_rows(
            unusable_polls(polls_df), self._paths["rejects"], _DELIVERY_KEY_COLUMNS
        )
        self._withdraw(
            table,
            latest_df.select(
                "file_name", explode("known_days").alias(*_PARTITION_COLUMNS)
            ),
        )
        write_table(
            readings_df.select(*self._schema.names),
            table.path,
            _PARTITION_COLUMNS,
            mode="append",
        )
        if self.csv_folder:
            write_csv(
                readings_df.select(*FACT_COLUMNS, *_PARTITION_COLUMNS),
                self.csv_folder,
                _PARTITION_COLUMNS,
                mode="append",
            )

    def _current_names(self, snapshots_df: DataFrame, days_df: DataFrame) -> DataFrame:
        """Return each file's latest delivery, unless superseded, with its new and logged dates."""
        month = trunc(to_date(timestamp_from_filename(col("file_name"))), "month")
        with_month_df = snapshots_df.withColumn(
            "month", coalesce(month, lit(_SENTINEL_DATE))
        )
        latest_df = with_month_df.groupBy("file_name", "month").agg(
            F.max("delivery_id").alias("delivery_id")
        )
        months = [
            month_start
            for (month_start,) in with_month_df.select("month").distinct().collect()
        ]
        logged_df = (
            read_table_or_empty(
                self._spark, self._paths["deliveries"], _DELIVERY_LOG_SCHEMA
            )
            .filter(col("month").isin(months))
            .groupBy("file_name")
            .agg(
                F.max("delivery_id").alias("known_id"),
                array_distinct(flatten(collect_set("days"))).alias("known_days"),
            )
        )
        joined_df = latest_df.join(logged_df, "file_name", "left").join(
            days_df, "file_name", "left"
        )
        return joined_df.filter("known_id IS NULL OR delivery_id >= known_id")

    def _withdraw(self, table: PartitionedTable, file_dates_df: DataFrame) -> None:
        """Delete the rows of the given files by rewriting the affected date partitions."""

        def exclude_files(existing_df: DataFrame, files_df: DataFrame) -> DataFrame:
            return lookup_join(
                existing_df, files_df.select("file_name"), "file_name", "left_anti"
            )

        if not (affected_partitions := table.upsert(file_dates_df, exclude_files)):
            return
        remaining_df = exclude_files(table.read(affected_partitions), file_dates_df)
        if self.csv_folder:
            facts_df = remaining_df.select(*FACT_COLUMNS, *_PARTITION_COLUMNS)
            write_csv(
                facts_df, self.csv_folder, _PARTITION_COLUMNS, mode="replace_partitions"
            )
        for partition in set(affected_partitions) - set(
            table.partitions_of(remaining_df)
        ):
            self._empty(partition, remaining_df.limit(0).drop(*_PARTITION_COLUMNS))

    def _empty(self, partition: Row, empty_df: DataFrame) -> None:
        """Truncate a partition directly, since dynamic overwrite skips partitions with no rows."""
        partition_dir = f"reading_date={partition.reading_date}"
        write_table(empty_df, f"{self._paths['readings']}/{partition_dir}")
        if self.csv_folder:
            write_csv(
                empty_df.select(*FACT_COLUMNS), f"{self.csv_folder}/{partition_dir}"
            )
