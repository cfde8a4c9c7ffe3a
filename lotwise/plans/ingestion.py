"""Ingestion jobs for raw feed documents and manually maintained files.

Documents are read from the ``feed_snapshots`` table or ``documents``, a directory of JSON files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from lotwise.operators import feeds
from lotwise.operators.readings import with_reading_date
from lotwise.schemas import FACT_COLUMNS, HDB_REGISTRY, TABLES
from lotwise.sources.archive import archive_snapshots
from lotwise.sources.csv_files import (
    export_single_csv,
    read_availability_csv,
    read_csv,
    write_csv,
)
from lotwise.sources.outputs import Output
from lotwise.sources.poll_folder import PollStore
from lotwise.sources.snapshots import load_delivered_snapshots
from lotwise.sources.tables import table_path


def land_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Archive the raw documents by feed and date, and return the archive listing."""
    snapshots = load_delivered_snapshots(spark, data_dir, documents)
    return archive_snapshots(snapshots, Output(spark, output).path("archive")).select(
        "file_name",
        "feed",
        "snapshot_time",
        "snapshot_date",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
    )


def validate_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate each delivered poll document and quarantine invalid ones with a reason."""
    polls = feeds.parse_polls(load_delivered_snapshots(spark, data_dir, documents))
    Output(spark, output).table("quarantine", feeds.unusable_polls(polls))
    return polls.select("delivery_id", "feed", "file_name", "status", "records")


def _ingest_feed(snapshots: DataFrame, feed: str, out: Output) -> DataFrame:
    store = PollStore(snapshots.sparkSession, out.folder, f"{feed}_", csv=f"{feed}_csv")
    store.load(snapshots, [feed])
    return store.read()


def ingest_hdb_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Flatten nested HDB poll documents into readings and load them into a CSV directory.

    Returns all readings under ``output``. A redelivered file name replaces its earlier rows.
    """
    snapshots = load_delivered_snapshots(spark, data_dir, documents)
    return _ingest_feed(snapshots, "hdb", Output(spark, output))


def ingest_lta_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse flat LTA poll documents into readings and load them into a CSV directory.

    Returns all readings under ``output``. A redelivered file name replaces its earlier rows.
    """
    snapshots = load_delivered_snapshots(spark, data_dir, documents)
    return _ingest_feed(snapshots, "lta", Output(spark, output))


def build_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the availability table from both feeds' documents, partitioned by reading date."""
    out = Output(spark, output)
    polls = feeds.parse_polls(load_delivered_snapshots(spark, data_dir, documents))
    out.table("rejects", feeds.unusable_polls(polls))
    readings = with_reading_date(feeds.poll_readings(polls).select(*FACT_COLUMNS))
    return out.table("availability", readings, ["reading_date"])


def export_lta_plain_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export LTA readings as CSV without commas in site names, for parsers that ignore quoting."""
    csv_dir = Output(spark, output).path("lta_plain_csv")
    polls = feeds.parse_polls(
        load_delivered_snapshots(spark, data_dir, documents), ["lta"]
    )
    readings = feeds.flatten_lta(polls).select(*FACT_COLUMNS)
    write_csv(feeds.strip_delimiters(readings, ["development"]), csv_dir)
    return read_availability_csv(spark, csv_dir)


def ingest_hdb_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    documents: str | None = None,
    output: str | None = None,
    file_name: str = "hdb_registry.csv",
) -> DataFrame:
    """Parse the open-data registry responses and export them as a single named CSV file."""
    file = Output(spark, output).path(file_name)
    export_single_csv(
        feeds.registry_records(load_delivered_snapshots(spark, data_dir, documents)),
        file,
    )
    return read_csv(spark, file, HDB_REGISTRY)


def import_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    file: str,
    table: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Create an input table from a CSV file or directory that matches the table's schema."""
    if table not in TABLES:
        raise ValueError(f"Unknown table {table!r}: choose from {', '.join(TABLES)}.")
    path = table_path(data_dir, table)
    read_csv(spark, file, TABLES[table], encoding).write.parquet(path)
    return spark.read.parquet(path)
