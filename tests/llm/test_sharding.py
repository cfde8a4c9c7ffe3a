"""Tests for shard balance, stability and slot numbering in hierarchical hash sharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from lotwise.llm.inputs import read_corpus_table
from lotwise.llm.queries import document_shards
from lotwise.llm.sharding import assign_shards, shard_for_key, build_uniform_tree
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    with_conflicting_columns,
)

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the key count for each (old shard, new shard) pair."""
    shard_cols = shard_for_key(col("id"), old_tree).alias("a"), shard_for_key(
        col("id"), new_tree
    ).alias("b")
    return {
        (a, b): count
        for a, b, count in spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = {
        "east": {"a": {0: 1, 1: 3}, "b": {2: 2, 3: 0}},
        "west": {"a": {4: 4}, "spare": {}},
    }
    fractions = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 4: 0.4}, abs=0.01)


def test_adding_region_moves_proportional_share_of_keys_to_new_shard_only(spark):
    moved_counts = Counter()
    for (source, target), count in count_shard_moves(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    ).items():
        moved_counts[target] += count * (source != target)
    assert dict(+moved_counts) == pytest.approx({16: NUM_KEYS / 17}, rel=0.06)


def test_reweighting_within_rack_only_moves_keys_in_that_rack(spark):
    reweighted_tree = build_uniform_tree(16)
    reweighted_tree["region-0"]["rack-1"].update({4: 0.5, 5: 1.5})
    moves = [
        pair
        for pair in count_shard_moves(spark, build_uniform_tree(16), reweighted_tree)
        if pair[0] != pair[1]
    ]
    assert {shard for pair in moves for shard in pair} == {4, 5, 6, 7}
    assert all(source == 4 or target == 5 for source, target in moves)


def test_slots_are_contiguous_with_skewed_key(spark):
    rows = (
        [(i, "text") for i in range(100)]
        + [(None, "hot")] * 300
        + make_edge_case_documents()
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    sharded_df = assign_shards(
        docs_df.withColumn("shard", lit("replaced")), build_uniform_tree(5)
    )
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        docs_df
    )
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(5))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {i for i, _ in rows}
    )


def test_shard_assignment_is_independent_of_partitioning(spark):
    rows = [(i, None) for i in range(200)]
    first_df, second_df = (
        assign_shards(make_documents_df(spark, rows, n), build_uniform_tree(16))
        for n in (1, 7)
    )
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)


def test_accepts_empty_input_and_rejects_zero_weight_tree(spark):
    assert assign_shards(make_documents_df(spark, []), build_uniform_tree(2)).isEmpty()
    with pytest.raises(ValueError, match="positive weight"):
        shard_for_key(col("id"), build_uniform_tree(0))


def test_manifest_covers_every_sample_document(spark, data_dir):
    manifest_df = document_shards(spark, data_dir)
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    bytes_by_doc_id = {doc.doc_id: (doc.text or "").encode() for doc in docs}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in bytes_by_doc_id.items()
    ]
    assert to_sorted_tuples(
        manifest_df.select("doc_id", "size", "text_crc32")
    ) == to_sorted_tuples(expected)
    assert manifest_df.filter(
        "grown_shard NOT IN (shard, 16) OR shard NOT BETWEEN 0 AND 15"
    ).isEmpty()
