"""Test the language model against an in-memory n-gram reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from lotwise.llm.language_model import fit_mixture_weights, score_documents
from lotwise.llm.queries import language_model_scores
from lotwise.llm.queries_sql import UNIGRAM_SCORES
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
    tokenize_words,
)


def is_every_fifth_doc():
    return col("doc_id") % 5 == 0


def trigrams(text):
    tokens = ["<start> ", "<start> ", *tokenize_words(text), "<end> "]
    return [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]


def estimates(train_texts, eval_trigrams):
    """Yield the relative frequencies and context-count buckets for each n-gram order."""
    train_trigrams = [trigram for text in train_texts for trigram in trigrams(text)]
    for order in (1, 2, 3):
        ngram_counts = Counter(trigram[-order:] for trigram in train_trigrams)
        context_counts = Counter(trigram[-order:-1] for trigram in train_trigrams)
        denominators = [context_counts[trigram[-order:-1]] for trigram in eval_trigrams]
        rel_freqs = [
            ngram_counts[trigram[-order:]] / max(count, 1)
            for trigram, count in zip(eval_trigrams, denominators)
        ]
        yield np.array(rel_freqs), np.array(
            [count.bit_length() for count in denominators]
        )


def reference_scores(train_texts, validation_texts, texts):
    uniform_prob = 1 / (
        len(
            {
                trigram[-1]
                for text in train_texts + validation_texts
                for trigram in trigrams(text)
            }
        )
        + 1
    )
    weights, lower_order_prob = [], uniform_prob
    for rel_freq, bucket in estimates(
        train_texts,
        [trigram for text in validation_texts for trigram in trigrams(text)],
    ):
        weights.append(
            fit_mixture_weights(
                bucket, rel_freq / lower_order_prob, np.ones(len(rel_freq))
            )
        )
        lower_order_prob = lower_order_prob + weights[-1][bucket] * (
            rel_freq - lower_order_prob
        )
    eval_trigrams, probability = [
        trigram for text in texts for trigram in trigrams(text)
    ], uniform_prob
    for weight, (rel_freq, bucket) in zip(
        weights, estimates(train_texts + validation_texts, eval_trigrams)
    ):
        probability = probability + weight[bucket] * (rel_freq - probability)
    end_offsets = np.cumsum([len(trigrams(text)) for text in texts])
    return [
        log_probs.sum()
        for log_probs in np.split(np.log10(probability), end_offsets[:-1])
    ]


def test_scores_match_reference_model(spark):
    phrases = [make_random_text(i, 3, vocabulary=30) for i in range(40)]
    rows = [
        (i, " ".join(phrases[i * j % 37] for j in range(i % 23))) for i in range(300)
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_documents())
    scored_rows = score_documents(
        with_conflicting_columns(docs_df), is_every_fifth_doc(), block_bytes=4000
    ).collect()

    is_validation = pmod(xxhash64(coalesce("text", lit(""))), 10) == 0
    train_texts, validation_texts = (
        [
            row.text
            for row in docs_df.filter(~is_every_fifth_doc() & split_filter).collect()
        ]
        for split_filter in (~is_validation, is_validation)
    )
    expected = reference_scores(
        train_texts, validation_texts, [row.text for row in docs_df.collect()]
    )
    assert sorted(row.score for row in scored_rows) == pytest.approx(
        sorted(expected), rel=5e-3
    )
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(trigrams(t)) for t in train_texts + validation_texts)
    }
    assert all(row.held_out for row in scored_rows if row.doc_id is None)


def test_text_probabilities_sum_to_one(spark):
    train_rows = [
        (5 * i + 1, ["", "a", "", "", "a a", ""][i % 6] + " " * i) for i in range(600)
    ]
    texts, longest_texts = [""], [""]
    for _ in range(8):
        texts += (
            longest_texts := [
                f"{text} {word}" for text in longest_texts for word in ("a", "unknown")
            ]
        )
    scored_df = score_documents(
        make_documents_df(spark, train_rows + [(0, t) for t in texts]),
        is_every_fifth_doc(),
    )
    total = sum(10**row.score for row in scored_df.filter("held_out").collect())
    assert 1 - 1e-4 < total <= 1 + 1e-9


def test_expectation_maximisation_recovers_known_mixture():
    higher_order_prob = np.array([0.9, 0.1, 0.0])
    lower_order_prob = np.array([0.2, 0.3, 0.5])
    counts = np.concatenate(
        [
            1e6 * (w * higher_order_prob + (1 - w) * lower_order_prob)
            for w in (0.25, 0.8)
        ]
    )
    weights = fit_mixture_weights(
        np.repeat([1, 2], 3), np.tile(higher_order_prob / lower_order_prob, 2), counts
    )
    assert weights[:4] == pytest.approx([0, 0.25, 0.8, 0.5], abs=1e-3)


def test_handles_empty_corpus_or_training_set(spark):
    assert score_documents(
        make_documents_df(spark, []), is_every_fifth_doc(), order=1
    ).isEmpty()
    row = score_documents(
        make_documents_df(spark, [(0, "a b")]), is_every_fifth_doc(), order=2
    ).first()
    assert tuple(row) == (0, True, 3, 0, 0, 0.0, 0.0)


def test_sample_corpus_counts_match_sql_and_scores_beat_unigram_baseline(
    spark, data_dir, duck
):
    scored_rows = sorted(language_model_scores(spark, data_dir).collect())
    ids = [row.doc_id for row in scored_rows]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    duck.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    for row, expected in zip(
        scored_rows, sorted(duck.sql(UNIGRAM_SCORES).fetchall()), strict=True
    ):
        assert row[:5] == expected[:5] and math.isclose(row.base_score, expected[5])
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
