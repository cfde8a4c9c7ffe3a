"""Streaming ingestion of poll documents into the availability table.

Each micro-batch is one ``PollStore`` load. Its cost scales with the changed data rather than the
table size, and documents can arrive arbitrarily late.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotwise.sources.poll_folder import PollStore
from lotwise.streaming.running import StreamTarget


def start_availability(snapshots: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Load each document's readings into ``readings``, routing invalid documents to ``rejects``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        PollStore(target.spark, target.folder).load(batch_df)

    return target.start(snapshots, process_batch)


def read_availability(target: StreamTarget) -> DataFrame:
    """Return the readings from the latest delivery of each ``file_name``."""
    return PollStore(target.spark, target.folder).read()
