"""Partition the pairwise comparisons within arbitrarily large groups into bounded-size tiles.

Each group is hash-partitioned into chunks. A tile pairs two chunks, or a chunk with itself, and is
computed as one matrix product in one task. Pairs exist only inside that task and are never
materialized as DataFrame rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lotwise.operators.joins import lookup_join

TILE_KEYS = ["group", "first_chunk", "second_chunk"]


def partition_into_chunks(
    df: DataFrame, is_probe: Column, chunk_fraction: Column
) -> DataFrame:
    """Hash-partition the rows of each ``group`` into chunks by ``node``.

    ``chunk_fraction`` is the fraction of a chunk that a row occupies. Rows matching ``is_probe``
    must be compared with every row in their group; non-probe rows need not be compared with each
    other. Probe and non-probe rows go to separate chunks, and groups without probes are dropped.
    """
    flagged_df = df.withColumns({"probes": is_probe, "share": chunk_fraction})

    def count_chunks(condition):
        return ceil(F.sum(when(condition, col("share")).otherwise(0))).cast("int")

    chunk_counts_df = flagged_df.groupBy("group").agg(
        count_chunks(col("probes")).alias("probe_chunks"),
        count_chunks(~col("probes")).alias("other_chunks"),
    )
    row_hash = xxhash64("node", "group")
    chunk_id = when(col("probes"), pmod(row_hash, "probe_chunks")).otherwise(
        col("probe_chunks") + pmod(row_hash, "other_chunks")
    )
    joined_df = lookup_join(
        flagged_df, chunk_counts_df.filter("probe_chunks > 0"), "group", "inner"
    )
    return joined_df.select(
        *df.columns,
        chunk_id.cast("int").alias("chunk"),
        "probe_chunks",
        (col("probe_chunks") + col("other_chunks")).alias("chunks"),
    )


def all_tiles(chunked: DataFrame) -> DataFrame:
    """Replicate rows to tiles so that every pair containing a probe is compared exactly once."""
    is_probe = col("chunk") < col("probe_chunks")
    num_partners = when(is_probe, col("chunks")).otherwise(col("probe_chunks"))
    return _replicate_to_tiles(chunked, lit(0), num_partners - 1)


def band_tiles(chunked: DataFrame) -> DataFrame:
    """Replicate rows to the diagonal and adjacent tiles. Exhaustive for up to two chunks."""
    chunk_id = col("chunk")
    return _replicate_to_tiles(
        chunked, greatest(chunk_id - 1, lit(0)), least(chunk_id + 1, col("chunks") - 1)
    )


def get_chunk_positions(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two chunks, which are identical for diagonal tiles."""
    chunk_ids = tile["chunk"].to_numpy()
    first_chunk, second_chunk = (tile[name][0].as_py() for name in TILE_KEYS[1:])
    return np.flatnonzero(chunk_ids == first_chunk), np.flatnonzero(
        chunk_ids == second_chunk
    )


def _replicate_to_tiles(
    chunked: DataFrame, first_partner: Column, last_partner: Column
) -> DataFrame:
    replicated_df = chunked.withColumn(
        "partner", explode(sequence(first_partner, last_partner))
    )
    return replicated_df.withColumns(
        {
            "first_chunk": least("chunk", "partner"),
            "second_chunk": greatest("chunk", "partner"),
        }
    ).drop("partner", "probe_chunks", "chunks")
