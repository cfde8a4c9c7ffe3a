"""Test greedy string tiling against brute force, and detection of injected benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.arrays import mix64
from lotwise.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from lotwise.llm.queries import benchmark_contamination
from lotwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

ITEM = make_random_text("item", 40).split()
OTHER_ITEM = make_random_text("other item", 20)
WORD_IDS_STRATEGY = st.lists(st.integers(1, 3), max_size=30)


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(text) - length + 1):
                if item[i : i + length] == text[j : j + length]:
                    item[i : i + length], text[j : j + length] = ["i"] * length, [
                        "t"
                    ] * length
                    tiles.append((i, j, length))
    return tiles


def benchmark(spark):
    items = [
        (1, " ".join(ITEM)),
        (1, " ".join(ITEM)),
        (2, OTHER_ITEM),
        (3, None),
        (4, "word"),
    ]
    return create_literal_df(
        spark,
        [*items, (None, make_random_text("no id", 9))],
        "item_id long, text string",
    )


def make_passage(*spans):
    return " filler ".join(" ".join(ITEM[start:end]) for start, end in spans)


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, text, min_match):
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, text))
    assert greedy_string_tiling(*hashed, min_match) == reference_tiles(
        item, text, min_match
    )


@pytest.mark.parametrize("rule", [TilingConfig(), TilingConfig(part_bytes=150)])
def test_flags_only_contaminated_documents(spark, rule):
    expected_matches = {
        f"{make_random_text(1, 20_000)} {make_passage((0, 40))}": (1, 1, 1.0),
        make_passage((30, 40), (10, 20), (0, 10), (20, 30)): (1, 1, 1.0),
        make_passage((0, 40)).upper().replace(" ", ",\n"): (1, 1, 1.0),
        make_passage((0, 9), (10, 19), (20, 29), (30, 39)): (1, 1, 0.9),
        make_passage((20, 40)): (1, 1, 0.5),
        f"{make_passage((0, 30))} {OTHER_ITEM}": (2, 2, 1.0),
        f"{OTHER_ITEM} {make_passage((0, 40))}": (2, 1, 1.0),
        make_random_text("no id", 9): (1, None, 1.0),
    }
    clean_texts = [
        make_passage((21, 40)),
        make_passage(*[(0, 10)] * 5),
        make_passage(*((i, i + 4) for i in range(36))),
    ]
    rows = [
        *enumerate([*expected_matches, *clean_texts]),
        (None, make_passage((20, 40))),
        *make_edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = find_contamination(docs_df, benchmark(spark), rule)
    expected = [
        (i, text in expected_matches, *expected_matches.get(text, (0, None, 0.0)))
        for i, text in rows
    ]
    assert to_sorted_tuples(result_df.drop("tiles")) == to_sorted_tuples(expected)
    tiles = result_df.filter("doc_id = 1").first().tiles
    assert tiles == [(0, 22, 10), (10, 11, 10), (20, 33, 10), (30, 0, 10)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, make_random_text(1, 50)), (2, None), (None, "")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*clean_rows, (1, OTHER_ITEM), (None, OTHER_ITEM)])
    )
    result_df = drop_contaminated(docs_df, benchmark(spark))
    assert result_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        with_conflicting_columns(make_documents_df(spark, clean_rows))
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(make_documents_df(spark, []), benchmark(spark)).isEmpty()
    docs_df = make_documents_df(spark, [(1, OTHER_ITEM)])
    assert drop_contaminated(docs_df, benchmark(spark).limit(0)).count() == 1


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir, duck):
    result_df = (
        benchmark_contamination(spark, data_dir).filter("contaminated").select("doc_id")
    )
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    assert (
        to_sorted_tuples(result_df)
        == to_sorted_tuples(duck.sql(reference_sql).fetchall())
        != []
    )
