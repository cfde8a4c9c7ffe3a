"""Distributed connected components for graphs too large for a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, pmod, xxhash64

from lotwise.llm.tasks import Columns, map_groups, materialize_rows
from lotwise.operators.joins import lookup_join

EDGES_PER_SHARD = 250_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node ``0..num_nodes - 1`` of an in-memory graph to its component's smallest node."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(
    links: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Reduce ``(node, root)`` edges to one row per node, pointing to its component's smallest node.

    The smallest node itself has no row. ``links`` is read twice, so it should be materialized.

    Alternates star contraction within each shard with pointer jumping until all shards converge.
    Edges point from the larger node to the smaller and are partitioned by the larger, which avoids
    skew: the edges of a high-degree root are never collected in one task.
    """
    num_shards = links.count() // edges_per_shard + 1
    star_edges_df = _contract_edges(links, num_shards, "node", "root")
    while num_shards > 1:
        parents_df = star_edges_df.groupBy("node").agg(
            F.min("root").alias("above"), count("*").alias("n")
        )
        joined_df = lookup_join(
            star_edges_df, parents_df.select(col("node").alias("root"), "above"), "root"
        )
        if (
            parents_df.filter("n > 1").isEmpty()
            and joined_df.filter("above IS NOT NULL").isEmpty()
        ):
            break
        compressed_df = joined_df.select(
            "node", coalesce("above", "root").alias("root")
        )
        star_edges_df = _contract_edges(compressed_df, num_shards, "node")
    return star_edges_df


def with_component_ids(
    members_df: DataFrame, star_edges_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``root`` and ``component_id`` (the component's smallest id) for each row's ``node``."""
    with_roots_df = with_roots(members_df, star_edges_df)
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup_join(with_roots_df, component_ids_df, "root")


def with_roots(members_df: DataFrame, star_edges_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``; an isolated node is its own root."""
    return lookup_join(members_df, star_edges_df, "node").withColumn(
        "root", coalesce("root", "node")
    )


def _contract_edges(links: DataFrame, num_shards: int, *shard_keys: str) -> DataFrame:
    edges_df = links.select("node", "root")
    sharded_df = edges_df.withColumn("shard", pmod(xxhash64(*shard_keys), num_shards))
    return materialize_rows(
        map_groups(sharded_df, ["shard"], _build_star_edges, edges_df.schema), "stars"
    )


def _build_star_edges(links: pa.Table) -> Columns:
    nodes = pc.unique(
        pa.chunked_array(links["node"].chunks + links["root"].chunks)
    ).sort()
    left, right = (
        pc.index_in(links[endpoint], nodes).to_numpy() for endpoint in ("node", "root")
    )
    roots = find_component_roots(len(nodes), left, right)
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes.take(leaves), "root": nodes.take(roots[leaves])}
