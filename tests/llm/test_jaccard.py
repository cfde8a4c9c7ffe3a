"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from lotwise.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from tests.llm.corpus import (
    components,
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    min_id,
    with_conflicting_columns,
    tokenize_words,
)


def shingles(text, size):
    words = tokenize_words(text)
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_clusters(rows, join):
    shingle_sets = [shingles(text, join.words) for _, text in rows]
    threshold = Fraction(str(join.threshold))

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return [
        (doc_id, len(doc_shingles), min_id(rows[i][0] for i in component))
        for (doc_id, _), doc_shingles, component in zip(
            rows, shingle_sets, components(len(rows), edges), strict=True
        )
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(6)}"
    return " ".join(words)


def make_near_duplicate_clusters(seed):
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        text = make_random_text(
            (seed, cluster_id), rng.choice([2, 4, 12, 60, 150]), rng.choice([4, 5000])
        )
        for _ in range(rng.randrange(1, 7)):
            texts.append(text := apply_random_edits(text, rng.randrange(3), rng))
    texts += [
        f"{make_random_text('boilerplate', 80)} {make_random_text(i, i % 12)}".upper()
        for i in range(30)
    ]
    return list(zip(rng.sample(range(800), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_components_match_brute_force(spark, words, threshold):
    rows = make_near_duplicate_clusters(words) + make_edge_case_documents()
    config = JaccardJoinConfig(words, threshold, block_bytes=8000)
    result_df = jaccard_components(
        with_conflicting_columns(make_documents_df(spark, rows)), config
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_clusters(rows, config)
    )


def test_chunking_large_group_preserves_components(spark):
    rng = random.Random(2)
    base_text = make_random_text("base", 200)
    texts = [apply_random_edits(base_text, rng.randrange(6), rng) for _ in range(120)]
    texts += [apply_random_edits(text, 2, rng) for text in texts[:60]]
    rows = list(enumerate(texts))
    config = JaccardJoinConfig(3, 0.9, chunk_rows=16)
    expected = brute_force_clusters(rows, config)
    assert 10 < len({component for _, _, component in expected}) < 100
    assert to_sorted_tuples(
        jaccard_components(make_documents_df(spark, rows), config)
    ) == to_sorted_tuples(expected)


def test_pairs_include_similar_sets_and_link_duplicates_to_min_id(spark):
    rows = sorted(make_near_duplicate_clusters(7))
    canonical_ids = {}
    expected = []
    for doc_id, text in rows:
        if (
            canonical_id := canonical_ids.setdefault(shingles(text, 5), doc_id)
        ) != doc_id:
            expected.append((canonical_id, doc_id, 1.0))
    for left, right in combinations(canonical_ids, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected.append(
                (
                    canonical_ids[left],
                    canonical_ids[right],
                    len(left & right) / len(left | right),
                )
            )
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (None, rows[0][1]), (900, None), (901, "")]
    )
    assert to_sorted_tuples(
        find_similar_pairs(docs_df, JaccardJoinConfig(chunk_rows=4))
    ) == to_sorted_tuples(expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(num_shingles, prefix):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    rows = [
        (1, make_text(10, "a")),
        (2, make_text(9, "a")),
        (3, make_text(19, "b")),
        (4, make_text(17, "b")),
    ]
    result_df = jaccard_components(
        make_documents_df(spark, rows), JaccardJoinConfig(3, 0.9)
    )
    assert to_sorted_tuples(result_df) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 19, 3),
        (4, 17, 4),
    ]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = make_random_text("kept", 100)
    rows = [
        (7, text),
        (7, text),
        (8, f"{text} more"),
        (None, text),
        (1, None),
        (2, ""),
        (3, "one"),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [rows[0], *rows[4:]])
    )
    assert result_df.dtypes == expected_df.dtypes
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected_df)


def test_handles_empty_input(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()
