"""Readers for directories of raw JSON files written by the pollers, one document per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    map_from_arrays,
    pmod,
    replace,
    substring_index,
    unix_millis,
    url_decode,
    xxhash64,
)

from lotwise.functions.clock import file_stamp, wall_clock
from lotwise.sources.tables import read_table

# Maps each file name prefix to its feed.
FEED_BY_PREFIX = {
    "hdb_avail": "hdb",
    "lta_avail": "lta",
    "hdb_registry": "registry",
    "ura_carpark": "ura",
}

_WHOLE_FILE_READ_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}
_IDS_PER_MILLISECOND = 1 << 20


def build_snapshot_file_name() -> Column:
    """Build a fetched document's file name from its feed prefix, landing time and delivery ID."""
    prefix_map = map_from_arrays(
        lit(list(FEED_BY_PREFIX.values())), lit(list(FEED_BY_PREFIX))
    )
    prefix = coalesce(prefix_map[col("feed")], lit("unknown_feed"))
    return format_string(
        "%s_%s_%d.json", prefix, file_stamp(col("landed_at")), "delivery_id"
    )


def read_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all documents under ``input_dir`` with the ``feed_snapshots`` schema."""
    return _to_snapshots(
        spark.read.format("text").options(**_WHOLE_FILE_READ_OPTIONS).load(input_dir)
    )


def load_delivered_snapshots(
    spark: SparkSession, data_dir: str, documents_dir: str | None
) -> DataFrame:
    """Read snapshots from ``documents_dir`` if given, else from the ``feed_snapshots`` table."""
    if documents_dir:
        return read_snapshots(spark, documents_dir)
    return read_table(spark, data_dir, "feed_snapshots")


def stream_snapshots(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the documents under ``input_dir`` with the ``feed_snapshots`` schema."""
    reader = spark.readStream.format("text").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _to_snapshots(reader.options(**_WHOLE_FILE_READ_OPTIONS).load(input_dir))


def _to_snapshots(raw_df: DataFrame) -> DataFrame:
    """Convert raw files to snapshots, with delivery IDs ordered by modification time.

    A hash of the file path breaks ties between subdirectories.
    """
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    modified_at = col("_metadata.file_modification_time")
    tiebreaker = pmod(xxhash64("_metadata.file_path"), lit(_IDS_PER_MILLISECOND))
    prefix = substring_index(file_name, "_", 2)
    feed_map = map_from_arrays(
        lit(list(FEED_BY_PREFIX)), lit(list(FEED_BY_PREFIX.values()))
    )
    return raw_df.select(
        (unix_millis(modified_at) * _IDS_PER_MILLISECOND + tiebreaker).alias(
            "delivery_id"
        ),
        coalesce(feed_map[prefix], lit("unknown")).alias("feed"),
        file_name.alias("file_name"),
        wall_clock(modified_at).alias("landed_at"),
        col("value").alias("payload"),
    )
