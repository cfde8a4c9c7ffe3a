"""Tables keyed by car park, updated incrementally from streaming readings.

These are streaming aggregations with bounded state: one entry per key, however long they run.
Each micro-batch emits the changed rows, which are upserted into the table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.readings import has_valid_count, is_cross_feed_duplicate
from lotwise.operators.sites import compute_site_capacity
from lotwise.sources import files
from lotwise.streaming.running import StreamTarget
from lotwise.workspace import materialize

DEFAULT_NUM_BUCKETS = 64


@dataclass(frozen=True)
class _BucketedSiteTable:
    """A table hash-partitioned by car park, to limit the data rewritten by small batches.

    The bucket count is fixed when the table is created, and stored with it.
    """

    name: str
    schema: str
    key: tuple[str, ...]

    def read(self, target: StreamTarget) -> DataFrame:
        return target.read(self.name, self.schema)

    def keep_current(
        self, aggregated_df: DataFrame, target: StreamTarget, buckets: int
    ) -> StreamingQuery:
        bucket_count_path = f"{target.folder}/{self.name}/_buckets"
        if not files.exists(target.spark, bucket_count_path):
            files.write_text(target.spark, bucket_count_path, str(buckets))
        bucket = pmod(
            F.hash("carpark_id"), int(files.read_text(target.spark, bucket_count_path))
        )

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, list(self.key), "left_anti"
            ).unionByName(updates_df)

        def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
            updates_df = materialize(updates_df.withColumn("bucket", bucket), "changes")
            table = target.writable(self.name, f"{self.schema}, bucket int", "bucket")
            table.upsert(updates_df, merge_by_key)

        return target.start(aggregated_df, process_batch, mode="update")


_CURRENT_AVAILABILITY_TABLE = _BucketedSiteTable(
    "current_availability",
    "carpark_id string, lot_type string, last_timestamp timestamp_ntz, available_lots int, "
    "readings bigint",
    ("carpark_id", "lot_type"),
)
_SITE_CAPACITY_TABLE = _BucketedSiteTable(
    "site_capacity",
    "carpark_id string, source string, max_available int, total_lots int, imputed boolean, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz",
    ("carpark_id", "source"),
)


def start_current_availability(
    readings: DataFrame, target: StreamTarget, buckets: int = DEFAULT_NUM_BUCKETS
) -> StreamingQuery:
    """Maintain the latest valid count per car park and lot type in ``current_availability``."""
    latest_reading = F.max(struct("timestamp", "available_lots"))
    availability_df = (
        readings.dropna(subset=_CURRENT_AVAILABILITY_TABLE.key)
        .filter(has_valid_count() & ~is_cross_feed_duplicate())
        .groupBy(*_CURRENT_AVAILABILITY_TABLE.key)
        .agg(
            latest_reading["timestamp"].alias("last_timestamp"),
            latest_reading["available_lots"].alias("available_lots"),
            count("*").alias("readings"),
        )
    )
    return _CURRENT_AVAILABILITY_TABLE.keep_current(availability_df, target, buckets)


def read_current_availability(target: StreamTarget) -> DataFrame:
    """Read the latest availability counts."""
    return _CURRENT_AVAILABILITY_TABLE.read(target)


def start_site_capacity(
    readings: DataFrame, target: StreamTarget, buckets: int = DEFAULT_NUM_BUCKETS
) -> StreamingQuery:
    """Maintain the capacity estimate per car park and feed in the ``site_capacity`` table."""
    return _SITE_CAPACITY_TABLE.keep_current(
        compute_site_capacity(readings, by=_SITE_CAPACITY_TABLE.key), target, buckets
    )


def read_site_capacity(target: StreamTarget) -> DataFrame:
    """Read the current capacity estimates."""
    return _SITE_CAPACITY_TABLE.read(target)
