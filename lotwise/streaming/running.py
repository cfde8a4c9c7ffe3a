"""Helpers for starting streaming queries and replaying a stored table as a stream."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotwise.sources import files
from lotwise.sources.partitioned import PartitionedTable
from lotwise.sources.tables import read_table_or_empty
from lotwise.workspace import brief_scratch


@dataclass(frozen=True)
class StreamTarget:
    """The directory that holds a streaming query's output tables and checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one it
    processes the backlog and stops. Either way, the next run resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. An interrupted batch is retried on restart."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with brief_scratch(self.spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently by overwriting its own ``batch_id`` partition."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read an output table, or return an empty DataFrame if it does not exist yet."""
        return read_table_or_empty(self.spark, f"{self.folder}/{name}", schema)

    def read_batches(self, name: str, schema: str) -> DataFrame:
        """Read a table written by ``write_batch``, including the ``batch_id`` column."""
        return self.read(name, f"{schema}, batch_id bigint")

    def writable(self, name: str, schema: str, partition_by: str) -> PartitionedTable:
        """Open a table for in-place updates. Only the query that owns it may call this."""
        path = f"{self.folder}/{name}"
        return PartitionedTable(
            self.spark, path, StructType.fromDDL(schema), [partition_by]
        )


def stream_table(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or any of its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def replay(
    df: DataFrame,
    target: StreamTarget,
    start_query: Callable[[DataFrame, StreamTarget], StreamingQuery],
    num_deliveries: int = 2,
    batches_per_delivery: int = 2,
) -> None:
    """Replay ``df`` through a streaming query, using the target's ``inbox`` directory as source.

    Rows arrive out of order, in several deliveries of about ``batches_per_delivery`` micro-batches
    each. The query stops between deliveries and resumes from its checkpoint. Completed deliveries
    are not rewritten, so an interrupted replay is safe to rerun.
    """
    spark = target.spark
    inbox_dir = f"{target.folder}/inbox"
    rows_per_file = max(1, df.count() // (2 * num_deliveries * batches_per_delivery))
    for delivery_index in range(num_deliveries):
        delivery_dir = f"{inbox_dir}/replay-{delivery_index}"
        if not files.exists(spark, f"{delivery_dir}/_SUCCESS"):
            delivery_df = df.filter(
                pmod(xxhash64(*df.columns), lit(num_deliveries)) == delivery_index
            )
            delivery_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                delivery_dir, "overwrite"
            )
        part_files = [
            name
            for name in files.list_dir(spark, delivery_dir)
            if name.startswith("part-")
        ]
        files_per_batch = math.ceil(len(part_files) / batches_per_delivery)
        run_target = (
            target
            if delivery_index == num_deliveries - 1
            else replace(target, interval=None)
        )
        start_query(
            stream_table(spark, inbox_dir, df.schema, files_per_batch), run_target
        ).awaitTermination()
