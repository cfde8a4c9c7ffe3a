"""Pack documents into training sequences using cutting-stock column generation.

Spark counts pieces by length. A linear program over that histogram chooses patterns of lengths that
fill a sequence, and how often to use each. Spark then ranks the pieces of each length, and a
piece's rank determines its pattern and sequence. Only the histogram is collected to the driver.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)

from lotwise.llm.arrays import to_binary_column, concat_ranges
from lotwise.llm.cutting_stock import plan_patterns
from lotwise.llm.tasks import (
    nest_row,
    select_id_and_text,
    map_batches,
    materialize_rows,
    unnest_row,
)
from lotwise.llm.tokenizing import Encoder
from lotwise.operators.ordering import add_row_numbers
from lotwise.sources.tables import create_literal_df

SEQUENCE_LENGTH = 4096
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and split documents, then assign each piece a sequence and offset."""
    return assign_to_sequences(tokenize_and_split(docs, encoder, capacity), capacity)


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity``.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian uint32). A null or empty text produces one piece containing only the
    end token. Duplicate rows and rows with a null id are processed like any other.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_batch(batch):
        row_offset = 0
        for ids, doc_offsets in broadcast_encoder.value.encode(batch["text"]):
            doc_tokens = np.diff(doc_offsets)
            piece_counts = -(-doc_tokens // capacity)
            row = np.repeat(np.arange(len(piece_counts)), piece_counts)
            start = concat_ranges(0, piece_counts) * capacity
            piece_offsets = np.append(doc_offsets[row] + start, len(ids))
            yield {
                "doc_id": batch["doc_id"].take(row_offset + row),
                "start": start,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[row],
                "ids": to_binary_column(ids, piece_offsets),
            }
            row_offset += len(piece_counts)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_id_and_text(docs), split_batch, schema)


def assign_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, num_buckets: int = 512
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Both are zero-based and contiguous. For planning, lengths are rounded up into ``num_buckets``
    buckets, which adds about half a bucket width of padding per piece. Pieces in a bucket are
    ranked by ``doc_id`` and ``start``; ties get consecutive ranks.
    """
    num_buckets = min(num_buckets, capacity)
    length = col("length")
    size = when(
        length.between(1, capacity), ceil(length * num_buckets / capacity)
    ).otherwise(raise_error(f"Every piece needs a length from 1 to {capacity}."))
    bucketed = nest_row(pieces, piece=monotonically_increasing_id(), size=size)
    materialized = materialize_rows(bucketed, "pieces")
    metadata = materialized.select(
        "piece", "size", "row.doc_id", "row.start", "row.length"
    )

    demand = np.zeros(num_buckets + 1, np.int64)
    for bucket, count in metadata.groupBy("size").count().collect():
        demand[bucket] = count
    ranked = add_row_numbers(
        metadata, ["doc_id", "start", "length"], "rank", within=["size"]
    )

    # The plan has at most a few patterns per bucket, so its size does not grow with the data.
    schema = (
        "size long, first_rank long, ranks long, per_sequence long, first_sequence long"
    )
    plan = create_literal_df(
        pieces.sparkSession, _rank_ranges(plan_patterns(demand)), schema
    )
    rank_offset = col("rank") - col("first_rank")
    assigned = (
        ranked.join(broadcast(plan), "size")
        .filter((rank_offset >= 0) & (rank_offset < col("ranks")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    positions = assigned.select(
        "piece",
        "sequence_id",
        (F.sum(length).over(sequence_window) - length).alias("offset"),
    )
    return unnest_row(materialized.join(positions, "piece"), "sequence_id", "offset")


def build_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate assigned pieces into ``sequence_id``, ``length``, ``boundaries`` and ``ids``.

    ``boundaries`` holds the start offset of each piece, for attention masks. Token ids are padded
    to ``capacity`` unless the length is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("p")
    )
    length = col("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(capacity).cast("int")
    ids = aggregate("p.ids", lit(b""), lambda acc, part: concat(acc, part))
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "length",
        col("p.offset").alias("boundaries"),
        rpad(ids, padded_length * _ID_BYTES, padding).alias("ids"),
    )


def _rank_ranges(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, ...]]:
    """Map each size in each pattern to its range of piece ranks and their target sequences."""
    assigned_counts = Counter()
    first_sequence = 0
    result = []
    for pattern, num_sequences in patterns:
        for size in np.flatnonzero(pattern).tolist():
            per_sequence = int(pattern[size])
            result.append(
                (
                    size,
                    assigned_counts[size] + 1,
                    per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                )
            )
            assigned_counts[size] += per_sequence * num_sequences
        first_sequence += num_sequences
    return result
