"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the row's key
and the child's name, and the highest score is selected (the straw buckets of Weil et al., "CRUSH",
2006). A child is selected in proportion to its weight, and its score is independent of its siblings.
When the tree changes, a row therefore only moves to a subtree that gained weight or from one that
lost weight. Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from lotwise.llm.tasks import nest_row, unnest_row
from lotwise.operators.ordering import add_row_numbers

# Region name -> rack name -> shard number -> weight.
ShardTree = Mapping[str, Mapping[str, Mapping[int, float]]]

_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, number: int>>>"


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> ShardTree:
    """Build a tree of equal-weight shards ``0..num_shards - 1``, filling racks and regions in order.

    Adding a shard in a new region only moves rows to that shard. Adding one to an existing region
    also moves rows to the other shards in that region, because the region's weight increases.
    """
    tree = {}
    for shard in range(num_shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region-{rack // racks_per_region}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def shard_for_key(key: Column, tree: ShardTree) -> Column:
    """Return the shard for a key. Null is a valid key, and zero-weight shards get no rows."""
    seed = xxhash64(key.cast("string"))

    def score_child(child):
        uniform = (shiftrightunsigned(xxhash64(seed, child["name"]), 12) + 0.5) / float(
            1 << 52
        )
        return struct(
            (log(uniform) / child["weight"]).alias("straw"), child["number"].alias("to")
        )

    node = lit(0)
    for level in _get_tree_levels(tree):
        children = get(from_json(lit(json.dumps(level)), _CHILDREN_TYPE), node)
        node = array_max(transform(children, score_child))["to"]
    return node


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    The shard depends only on the key and the tree. Slots are ordered by a hash of the key, so each
    shard is in pseudorandom order. Rows with equal keys, including nulls, share a shard and get
    adjacent slots in unspecified order. No task processes a whole shard or all rows of one key. The
    input is read twice, so it should be materialized or cheap to compute.
    """
    keyed_df = nest_row(df, key=col(key_col), shard=shard_for_key(col(key_col), tree))
    numbered_df = add_row_numbers(
        keyed_df, [xxhash64("key"), "key"], "slot", within=["shard"]
    )
    return unnest_row(numbered_df.withColumn("slot", col("slot") - 1), "shard", "slot")


def _get_tree_levels(tree: ShardTree) -> list[list[list[dict]]]:
    """Return the positive-weight nodes at each level of the tree, grouped by parent."""
    if _subtree_weight(tree) <= 0:
        raise ValueError("The tree needs a shard with a positive weight.")
    levels, parents = [], [("", tree)]
    while parents:
        level, next_parents = [], []
        for path, parent in parents:
            level.append([])
            for name, child in parent.items():
                if (weight := _subtree_weight(child)) > 0:
                    child_id = len(next_parents) if isinstance(child, Mapping) else name
                    level[-1].append(
                        {"name": f"{path}/{name}", "weight": weight, "number": child_id}
                    )
                    if isinstance(child, Mapping):
                        next_parents.append((f"{path}/{name}", child))
        levels.append(level)
        parents = next_parents
    return levels


def _subtree_weight(node: Mapping | float) -> float:
    return (
        sum(map(_subtree_weight, node.values()))
        if isinstance(node, Mapping)
        else max(node, 0.0)
    )
