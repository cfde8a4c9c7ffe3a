"""Test the embedding range join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lotwise.llm.embedding_dedup import (
    RangeJoinConfig,
    find_candidate_cells,
    find_near_duplicate_vectors,
)
from lotwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    components,
    to_sorted_tuples,
    min_id,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, topic int"
EDGE_CASE_VECTORS = [
    (900, None, 0),
    (901, [], 0),
    (902, [0.0, 0.0, 0.0], 0),
    (903, [0.0, 0.0, 0.0], 0),
    (904, [1.0, None, 1.0], 0),
    (905, [1.0, float("nan"), 1.0], 0),
    (906, [1.0, float("-inf"), 1.0], 0),
    (907, [1.0, 1.0, 1.0], None),
    (908, [1.0, 1.0, 1.0], None),
    (909, [1.0, 1.0], 0),
    (909, [1.0, 1.0], 0),
    (None, [1e300, 1e300], 0),
    (910, [1e-300, 1e-300], 0),
    (None, [1.0, 1.0], 77),
]


def brute_force_dedup(rows, min_cosine):
    def normalize(values):
        vector = np.array(values or [0], float)
        if not np.isfinite(vector).all() or not vector.any():
            return None
        vector /= np.abs(vector).max()
        return vector / np.linalg.norm(vector)

    unit_vectors = {
        i: normalize(values)
        for i, (_, values, topic) in enumerate(rows)
        if topic is not None
    }
    valid_indices = [i for i, vector in unit_vectors.items() if vector is not None]
    edges = [
        (i, j)
        for i, j in combinations(valid_indices, 2)
        if (rows[i][2], len(unit_vectors[i])) == (rows[j][2], len(unit_vectors[j]))
        and unit_vectors[i] @ unit_vectors[j] >= min_cosine
    ]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = [
        min_id(rows[i][0] for i in component)
        for component in components(len(rows), edges)
    ]
    return [
        (row[0], degree[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "join", [RangeJoinConfig(), RangeJoinConfig(cell_rows=20, chunk_rows=25)]
)
def test_degrees_and_components_match_brute_force(spark, join):
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=5) + rng.normal(scale=0.02, size=(60, 5))
    vectors = [*rng.normal(size=(400, 5)), *dense_cluster, *[dense_cluster[0]] * 150]
    rows = [
        (i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)
    ] + EDGE_CASE_VECTORS
    embeddings_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA).repartition(3)
    )
    result_df = find_near_duplicate_vectors(embeddings_df, join, within="topic")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_dedup(rows, join.cosine)
    )


def test_tightly_clustered_vectors_probe_only_their_assigned_cell():
    pivots = np.eye(8)
    vectors = np.repeat(pivots, 20, axis=0) + np.random.default_rng(0).normal(
        0, 0.03, (160, 8)
    )
    assigned_cells, candidate_mask = find_candidate_cells(
        vectors / np.linalg.norm(vectors, axis=1)[:, None], pivots, 0.38
    )
    assert (
        assigned_cells.tolist()
        == np.nonzero(candidate_mask)[1].tolist()
        == np.repeat(range(8), 20).tolist()
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(
        create_literal_df(spark, [], SCHEMA), within=None
    ).isEmpty()
