"""Find near-duplicate vectors with an exact metric range join (based on Jacox and Samet, 2008).

For unit vectors, cosine similarity of at least ``t`` means distance at most ``r = sqrt(2 - 2t)``.
Pivots partition each group of vectors into Voronoi cells; a vector's home cell is that of its
nearest pivot. By the triangle inequality, a vector with a neighbour in another cell is at most
``2r`` further from that cell's pivot than from its own, and within ``r`` of the cell boundary. Such
vectors are replicated to the other cell, in one direction per pair of cells, so that each cell can
be joined independently.

Clustered vectors need little replication. Uniformly distributed high-dimensional vectors are near
every boundary, so the cost becomes quadratic in the group size, although tile size stays bounded.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    lpad,
    pmod,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from lotwise.llm.arrays import sizes_to_offsets, run_offsets
from lotwise.llm.components import (
    connected_components,
    find_component_roots,
    with_component_ids,
)
from lotwise.llm.tasks import Columns, map_batches, map_groups, materialize_rows
from lotwise.llm.tiles import (
    TILE_KEYS,
    all_tiles,
    partition_into_chunks,
    get_chunk_positions,
)
from lotwise.operators.joins import lookup_join

# Widen the bounds so that rounding errors never exclude a candidate cell.
_TOLERANCE = 1e-6
_DISTANCES_PER_BATCH = 1 << 20
_MIN_PIVOTS = 4


@dataclass(frozen=True)
class RangeJoinConfig:
    """Similarity threshold and partitioning settings. Only ``cosine`` affects results.

    Each group gets about one pivot per ``cell_rows`` vectors, with a small minimum.
    ``pivot_bytes`` caps the total size of the broadcast pivots and takes precedence.
    """

    cosine: float = 0.93
    cell_rows: int = 1024
    chunk_rows: int = 2048
    pivot_bytes: int = 64 << 20


def find_near_duplicate_vectors(
    vectors: DataFrame,
    join: RangeJoinConfig = RangeJoinConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity meets the threshold, in double precision.

    Returns ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (smallest id in the
    connected component) and ``kept`` (whether the row has that id) for each row. Rows are compared
    only if they have the same non-null ``within`` value and vector dimension. Vectors that are
    null, empty or zero, or contain a null or non-finite value, never match. Duplicate rows match
    each other and get the same result. A row with a null id is kept only if all ids in its
    component are null.
    """
    values = col("embedding").cast("array<double>")
    group_key = col(within).cast("string") if within else lit("")
    is_finite = forall(
        values, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        group_key.isNotNull() & is_finite & exists(values, lambda value: value != 0)
    )
    space = concat_ws(":", size(values), group_key)
    hash_parts = (
        lpad(F.hex(xxhash64(lit(seed), space, values)), 16, "0") for seed in (1, 2)
    )
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        space.alias("space"),
        when(is_valid, unhex(concat(*hash_parts))).alias("node"),
        col("embedding").alias("embedding"),
    )
    rows = materialize_rows(rows, "vectors")
    valid_rows = rows.filter(col("node").isNotNull())

    # Deduplicate identical vectors before the join, and weight them by their copy count.
    deduplicated = valid_rows.groupBy("space", "node").agg(
        first("embedding").alias("embedding"), count("*").alias("copies")
    )
    points = materialize_rows(deduplicated, "points")
    assigned = materialize_rows(_assign_cells(points, join), "visits")
    replicated = assigned.select("*", explode("cells").alias("cell")).select(
        *points.columns[1:], "home", "cell", struct("space", "cell").alias("group")
    )
    chunked = partition_into_chunks(
        replicated, col("cell") == col("home"), lit(1 / join.chunk_rows)
    )
    schema = "node binary, root binary, partners long"
    matches = map_groups(
        all_tiles(chunked), TILE_KEYS, lambda tile: _join_tile(tile, join), schema
    )
    matches = materialize_rows(matches, "neighbours")

    duplicate_counts = points.select(
        "node", (col("copies") - 1).alias("partners")
    ).filter("partners > 0")
    degrees = (
        matches.drop("root")
        .union(duplicate_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("n"))
    )
    components = connected_components(matches.filter("node != root"))
    labelled = with_component_ids(
        valid_rows.select("vec_id", "node"), components, "vec_id"
    )
    valid_results = lookup_join(labelled, degrees, "node").select(
        "vec_id", coalesce("n", lit(0)).alias("n_links"), "component_id"
    )
    invalid_results = rows.filter(col("node").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow in the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_space(points: pa.Table) -> dict[str, pa.Table]:
    ordered = points.sort_by([("space", "ascending"), ("node", "ascending")])
    spaces = ordered["space"].to_numpy()
    return {
        spaces[start]: ordered[start:end]
        for start, end in pairwise(run_offsets(spaces))
    }


def _sample_pivots(points: DataFrame, join: RangeJoinConfig) -> dict[str, np.ndarray]:
    """Sample pivots by hash. If they exceed ``pivot_bytes``, cap all groups at the same rate."""
    max_dim = points.agg(F.max(size("embedding"))).first()[0] or 1
    group_sizes = points.groupBy("space").count().filter(col("count") >= _MIN_PIVOTS**2)
    sample_key = pmod(xxhash64("node"), 1 << 40) / (1 << 40)
    sample_rate = greatest(_MIN_PIVOTS / col("count"), lit(1 / join.cell_rows))
    sampled = lookup_join(points, group_sizes, "space", "inner").filter(
        sample_key < sample_rate
    )
    pivots = (
        sampled.orderBy(sample_key, "node")
        .limit(join.pivot_bytes // (8 * max_dim + 64))
        .toArrow()
    )
    return {
        space: _normalize_embeddings(group["embedding"])
        for space, group in _group_by_space(pivots).items()
    }


def _assign_cells(points: DataFrame, join: RangeJoinConfig) -> DataFrame:
    """Add each point's ``home`` cell and the list of all ``cells`` it must be joined in."""
    pivots = points.sparkSession.sparkContext.broadcast(_sample_pivots(points, join))
    radius = np.sqrt(max(2 - 2 * join.cosine, 0)) + _TOLERANCE

    def with_cell_columns(rows, home, cell_mask):
        offsets = sizes_to_offsets(cell_mask.sum(axis=1)).astype(np.int32)
        cells = pa.ListArray.from_arrays(offsets, np.nonzero(cell_mask)[1].copy())
        return {
            **dict(zip(rows.column_names, rows.columns)),
            "home": home,
            "cells": cells,
        }

    def assign_batch(batch):
        table = pa.Table.from_batches([batch])
        has_pivots = pc.is_in(table["space"], pa.array(list(pivots.value), pa.string()))
        single_cell_rows = table.filter(pc.invert(has_pivots))
        yield with_cell_columns(
            single_cell_rows,
            np.zeros(len(single_cell_rows), int),
            np.ones((len(single_cell_rows), 1), bool),
        )
        for space, group in _group_by_space(table.filter(has_pivots)).items():
            batch_size = max(_DISTANCES_PER_BATCH // len(pivots.value[space]), 1)
            for rows in (
                group[start : start + batch_size]
                for start in range(0, len(group), batch_size)
            ):
                unit_vectors = _normalize_embeddings(rows["embedding"])
                yield with_cell_columns(
                    rows,
                    *find_candidate_cells(unit_vectors, pivots.value[space], radius),
                )

    return map_batches(
        points, assign_batch, f"{points.schema.toDDL()}, home int, cells array<int>"
    )


def find_candidate_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of its candidate cells, including home."""
    cosines = unit_vectors @ pivots.T
    home = cosines.argmax(axis=1)
    home_cosine = cosines.max(axis=1, keepdims=True)

    def to_distance(cosine):
        return np.sqrt(np.maximum(2 - 2 * cosine, 0))

    near_pivot = to_distance(cosines) - to_distance(home_cosine) <= 2 * radius
    near_boundary = (
        home_cosine - cosines
        <= radius * to_distance(pivots[home] @ pivots.T) + _TOLERANCE
    )
    # Replicate one way per cell pair: to the lower index if the difference is odd, else the higher.
    index_diff = np.arange(len(pivots)) - home[:, None]
    is_target = (index_diff < 0) == (index_diff % 2 == 1)
    return home, near_pivot & near_boundary & is_target


def _join_tile(tile: pa.Table, join: RangeJoinConfig) -> Columns:
    """Return the neighbour count and component root, within this tile, of each matched point."""
    left, right = get_chunk_positions(tile)
    unit_vectors = _normalize_embeddings(tile["embedding"])
    copies = tile["copies"].to_numpy()
    is_match = unit_vectors[left] @ unit_vectors[right].T >= join.cosine
    src, dst = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    src = left.astype(np.int32)[src]
    dst = right.astype(np.int32)[dst]
    degrees = np.zeros(len(tile), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    matched = np.flatnonzero(degrees)
    roots = find_component_roots(len(tile), src, dst)[matched]
    nodes = tile["node"]
    return {
        "node": nodes.take(matched),
        "root": nodes.take(roots),
        "partners": degrees[matched],
    }
