"""Archive of raw feed documents, from which any downstream job can be replayed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, to_date

from lotwise.functions.parsing import timestamp_from_filename
from lotwise.operators.feeds import latest_deliveries
from lotwise.sources.partitioned import PartitionedTable
from lotwise.sources.snapshots import build_snapshot_file_name
from lotwise.sources.tables import write_table
from lotwise.workspace import materialize


def archive_snapshots(snapshots: DataFrame, path: str) -> DataFrame:
    """Archive raw documents, partitioned by feed and date, and return all current documents.

    Missing file names are generated. For each file name, only the highest ``delivery_id`` keeps its
    payload; superseded rows are marked ``replaced`` and their payload is set to null. New file
    names are appended, and only partitions containing a replaced document are rewritten.
    """
    named_snapshots = snapshots.withColumn(
        "file_name", coalesce("file_name", build_snapshot_file_name())
    )
    snapshot_time = timestamp_from_filename(col("file_name"))
    incoming = latest_deliveries(named_snapshots).withColumns(
        {
            "snapshot_time": snapshot_time,
            "snapshot_date": to_date(coalesce(snapshot_time, "landed_at")),
            "replaced": lit(False),
        }
    )
    archive = PartitionedTable(
        named_snapshots.sparkSession, path, incoming.schema, ["feed", "snapshot_date"]
    )
    if not archive.read().isEmpty():
        _drop_replaced_payloads(archive, incoming)
        incoming = incoming.join(
            _read_current_documents(archive), "file_name", "left_anti"
        )
    # Each document is one row, so an interrupted write leaves complete documents that a rerun skips.
    write_table(
        incoming.select(*archive.schema.names),
        path,
        archive.partition_by,
        mode="append",
    )
    return _read_current_documents(archive)


def _read_current_documents(archive: PartitionedTable) -> DataFrame:
    return archive.read().filter("NOT replaced").drop("replaced")


def _drop_replaced_payloads(archive: PartitionedTable, incoming: DataFrame) -> None:
    incoming_ids = incoming.select("file_name", col("delivery_id").alias("newer_id"))
    replaced = (
        _read_current_documents(archive)
        .join(incoming_ids, "file_name")
        .filter("delivery_id < newer_id")
    )

    def drop_payloads(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.join(updates.select("file_name", "newer_id"), "file_name", "left")
            .withColumn("replaced", expr("replaced OR newer_id IS NOT NULL"))
            .withColumn("payload", expr("IF(replaced, NULL, payload)"))
        )

    archive.upsert(materialize(replaced.drop("payload"), "replaced"), drop_payloads)
