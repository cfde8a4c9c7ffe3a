"""A corpus stored as blocks of documents, each small enough to fit in one task's memory.

Blocks are materialized, so a position within a block is a stable address despite executor failures
or duplicate ids. Corpus-wide results are joined back to each block as *annotations*: rows keyed by
block id.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, zeroifnull
from pyspark.sql.types import StructType

from lotwise.llm.arrays import to_binary_column, run_offsets
from lotwise.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    materialize_rows,
    iter_text_slices,
)
from lotwise.llm.text import Cuts

# A task needs about 40 times a block's size in memory. Larger blocks reduce shuffle volume.
BLOCK_BYTES = 4 << 20

_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Block:
    """A deserialized batch of documents processed by a single task."""

    number: int
    kind: int
    rows: pa.RecordBatch

    def precedence(self) -> np.ndarray:
        """Return each row's ``doc_id`` as a sort key, with nulls last."""
        return self.rows["doc_id"].cast(pa.int64()).fill_null(_INT64_MAX).to_numpy()

    def without(self, cuts: Cuts) -> pa.RecordBatch:
        """Return the rows with the given spans removed from their text. Null text stays null."""
        remainder = cuts.whole_characters().remainder().view(pa.string())
        texts = pc.if_else(self.rows["text"].is_valid(), remainder, None)
        return self.rows.set_column(
            self.rows.schema.get_field_index("text"), "text", texts
        )


@dataclass(frozen=True)
class Blocks:
    """A table with one row per block of documents."""

    table: DataFrame
    row_schema: StructType
    column_names: list[str]
    count: int
    text_bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, kind: str | None = None
    ) -> "Blocks":
        """Materialize documents, with all columns, in blocks of about ``block_bytes`` of text.

        ``kind`` names a low-cardinality integer column; different values never share a block.
        """
        internal_names = [
            (
                name.lower()
                if name.lower() in ("doc_id", "text", kind)
                else f"carried_{idx}"
            )
            for idx, name in enumerate(docs.columns)
        ]

        def split_into_blocks(batch):
            for value in pc.unique(batch[kind]).to_pylist() if kind else [0]:
                rows = batch.filter(pc.equal(batch[kind], value)) if kind else batch
                for row_slice in iter_text_slices(rows["text"], block_bytes):
                    text_bytes = pc.sum(
                        pc.binary_length(rows["text"][row_slice])
                    ).as_py()
                    yield {
                        "kind": [value],
                        "text_bytes": [text_bytes],
                        "rows": [_serialize_rows(rows[row_slice])],
                    }

        renamed_df = docs.toDF(*internal_names)
        serialized_df = map_batches(
            renamed_df, split_into_blocks, "kind int, text_bytes long, rows binary"
        )
        table = materialize_rows(
            serialized_df.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        return cls(table, renamed_df.schema, docs.columns, **_get_table_stats(table))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying table."""
        return self.table.sparkSession

    def of_kind(self, kind: int) -> "Blocks":
        """Filter to blocks of the given kind."""
        table = self.table.filter(col("kind") == kind)
        return replace(self, table=table, **_get_table_stats(table))

    def map(
        self, func: Callable[[Block], Columns], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block."""

        def process_batch(batch):
            return (
                func(_deserialize_block(batch, row_idx))
                for row_idx in range(len(batch))
            )

        return map_batches(self.table, process_batch, schema)

    def join(
        self,
        annotations_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup blocks with ``annotations_df`` by block id and apply ``func`` to each pair."""

        def process_cogroup(block_table, block_annotations):
            return func(_deserialize_block(block_table, 0), block_annotations)

        return map_cogroups(
            self.table, annotations_df, ["block"], process_cogroup, schema
        )

    def rewrite(
        self,
        annotations_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.RecordBatch],
    ) -> DataFrame:
        """Like ``join``, but ``func`` filters or edits rows and the document schema is restored."""

        def rewrite_block(block, block_annotations):
            rows = func(block, block_annotations)
            return dict(zip(rows.schema.names, rows.columns, strict=True))

        return self.join(annotations_df, rewrite_block, self.row_schema).toDF(
            *self.column_names
        )


def pack_records_by_key(
    key_column: str, keys: np.ndarray, records: np.ndarray
) -> Columns:
    """Pack NumPy records into one binary ``records`` value per key, with keys in ``key_column``."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    return {
        key_column: keys[order[offsets[:-1]]],
        "records": to_binary_column(records[order], offsets),
    }


def _get_table_stats(table: DataFrame) -> dict[str, int]:
    total_bytes = zeroifnull(F.sum("text_bytes")).alias("text_bytes")
    return table.agg(F.count("*").alias("count"), total_bytes).first().asDict()


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 4), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_block(batch: pa.RecordBatch | pa.Table, row_idx: int) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    stream = pa.ipc.open_stream(batch["rows"][row_idx].as_buffer(), options=options)
    block_id, kind = (batch[name][row_idx].as_py() for name in ("block", "kind"))
    return Block(block_id, kind, stream.read_next_batch())
