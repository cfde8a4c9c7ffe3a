"""Test the toxicity and quality classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from lotwise.llm.inputs import held_out, read_corpus_table
from lotwise.llm.labels import SampleLimits, sample_labelled_documents
from lotwise.llm.quality import fit_quality, score_quality
from lotwise.llm.queries import quality_scores, toxicity_scores
from lotwise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lotwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def remark(number):
    """Return (text, toxicity label). Toxic texts end in a synthetic word, bigram or skip-gram."""
    rng = random.Random(number)
    words = make_random_text(number, rng.choice([10, 60, 300]), vocabulary=800).split()
    words[:0], words[5:5] = ["frob", "snee"], ["grue", "wug"]
    insult = rng.choice(
        ["Zorp!", "grue frob", f"wug {make_random_text(-number, 1)} snee"]
    )
    return " ".join(words + [insult] * (number % 4 == 0)), int(number % 4 == 0)


def inflected_remark(number):
    """Return (text, toxicity label) with a unique insult variant or a same-prefix benign word."""
    is_toxic = number % 4 == 0
    return (
        f"{make_random_text(number, 30)} {'blorfug' if is_toxic else 'blorfan'}{number}",
        int(is_toxic),
    )


def page(number):
    """Return (text, quality label). Low-quality texts are corrupted in one of three ways."""
    words = make_random_text(number, 40 + number % 200).split()
    corrupted_texts = {
        0: " ".join(f"{word.upper()}!!" for word in words),
        1: " | ".join(words),
        2: " ".join(word for word in words[:12] for _ in range(9)),
    }
    return corrupted_texts.get(number % 10, " ".join(words)), int(
        number % 10 not in corrupted_texts
    )


def fit_classifier(spark, fit_fn, make_example):
    examples = {doc_id: make_example(doc_id) for doc_id in range(600)}
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in examples.items()]
    )
    labels_df = create_literal_df(
        spark, [(doc_id, y) for doc_id, (_, y) in examples.items()], LABELS_SCHEMA
    )
    return fit_fn(with_conflicting_columns(docs_df), labels_df)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_classifier(spark, fit_toxicity, remark)


@pytest.fixture(scope="module")
def quality(spark):
    return fit_classifier(spark, fit_quality, page)


def compute_accuracy(spark, score_fn, model, make_example):
    test_examples = {doc_id: make_example(doc_id) for doc_id in range(1000, 1300)}
    scored_df = score_fn(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in test_examples.items()]
        ),
        model,
    )
    return np.mean(
        [row.predicted == test_examples[row.doc_id][1] for row in scored_df.collect()]
    )


def test_toxicity_model_learns_unigrams_bigrams_and_skip_grams_with_few_weights(
    spark, toxicity
):
    assert compute_accuracy(spark, score_toxicity, toxicity, remark) >= 0.98
    assert len(toxicity.weights) < 500


def test_distinguishes_unseen_insult_variants_from_words_with_same_prefix(spark):
    model = fit_classifier(spark, fit_toxicity, inflected_remark)
    assert compute_accuracy(spark, score_toxicity, model, inflected_remark) >= 0.98


def test_quality_model_detects_corrupted_documents(spark, quality):
    assert compute_accuracy(spark, score_quality, quality, page) >= 0.98


def test_quality_score_is_weighted_knn_vote(quality):
    texts = pa.array(f"{page(n)[0]} {page(n + 1)[0]}" for n in range(2000, 2040))
    expected = []
    for vector in quality.embed(texts):
        nearest = sorted(zip(quality.vectors @ vector, quality.labels))[-7:]
        expected.append(
            sum(cosine**16 * label for cosine, label in nearest)
            / sum(cosine**16 for cosine, _ in nearest)
        )
    assert quality.score(texts) == pytest.approx(expected)


def test_drops_only_toxic_rows_and_detects_insult_at_end_of_long_text(spark, toxicity):
    clean_rows = [(1, remark(1001)[0]), (2, None), (None, ""), (3, "calm " * 200_000)]
    toxic_rows = [(1, remark(1000)[0]), (4, "calm " * 200_000 + "zorp")]

    def make_df(rows):
        return with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
            "score", lit("own")
        )

    assert to_sorted_tuples(
        drop_toxic(make_df(clean_rows + toxic_rows), toxicity)
    ) == to_sorted_tuples(make_df(clean_rows))


@pytest.mark.parametrize(
    ("score", "model"), [(score_toxicity, "toxicity"), (score_quality, "quality")]
)
def test_scores_edge_case_documents(spark, request, score, model):
    model = request.getfixturevalue(model)
    scored_rows = score(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents())),
        model,
    ).collect()
    assert len(scored_rows) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert score(make_documents_df(spark, []), model).isEmpty()


def test_models_fit_without_labels_reject_nothing(spark):
    docs_df = make_documents_df(spark, [(1, "text")])
    labels_df = create_literal_df(spark, [(1, None)], LABELS_SCHEMA)
    assert score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).first().score == 0
    assert score_quality(docs_df, fit_quality(docs_df, labels_df)).first().score == 1


def test_sampling_respects_limits_and_merges_duplicates(spark):
    rows = [(i, f"text {i:05}") for i in range(200)] + [
        (200, "copy"),
        (200, "copy"),
        (201, "copy"),
    ]
    labels_df = create_literal_df(
        spark, [(i, i % 2) for i in range(202)] + [(None, 1)], LABELS_SCHEMA
    )
    docs_df = make_documents_df(spark, rows)
    assert (
        sample_labelled_documents(docs_df, labels_df, SampleLimits(30, 10_000)).count()
        <= 30
    )
    assert (
        19
        <= sample_labelled_documents(docs_df, labels_df, SampleLimits(500, 200)).count()
        <= 21
    )
    full_sample_df = sample_labelled_documents(
        docs_df, labels_df, SampleLimits(500, 10_000)
    )
    assert to_sorted_tuples(full_sample_df.filter("text = 'copy'").select("label")) == [
        (0.5,)
    ]


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, label
):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scores_df = job(spark, data_dir)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row[label] for row in held_out_rows]) >= 0.85

    flipped_label = when(held_out(5), 1 - col(label)).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    result_dfs = scores_df, job(spark, str(tmp_path))
    before, after = (dict(df.select("doc_id", "score").collect()) for df in result_dfs)
    assert after == pytest.approx(before, abs=1e-9)
