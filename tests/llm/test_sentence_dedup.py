"""Test sentence-span deduplication against a sequential reference implementation."""

import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest

from lotwise.llm.inputs import read_corpus_table
from lotwise.llm.queries import repeated_sentences
from lotwise.llm.sentence_dedup import (
    SpanConfig,
    find_repeated_sentences,
    remove_repeated_sentences,
)
from lotwise.llm.text import Texts
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    precedence,
    make_random_text,
    with_conflicting_columns,
    tokenize_words,
)


def split_sentences(text, config):
    """Return the text's leading whitespace and its sentences, each with trailing whitespace."""
    words = list(re.finditer(r"[^\x20\x09-\x0d]+", text))
    hashes = Texts.of(pa.array([text])).words().hashes.tolist()
    start_indices, sentence_start = set(), 0
    for index, word in enumerate(words):
        prev_word = words[index - 1]
        if (
            not index
            or prev_word[0][-1] in ".!?"
            or "\n" in text[prev_word.end() : word.start()]
        ):
            start_indices.add(sentence_start := index)
        window = range(index + 1 - config.run_on_words, index + 1)
        if window.start >= sentence_start:
            min_hash = min(hashes[i] for i in window)
            start_indices.update(i for i in window if hashes[i] == min_hash)
    boundaries = [*(words[index].start() for index in sorted(start_indices)), len(text)]
    return text[: boundaries[0]], [
        text[start:end] for start, end in pairwise(boundaries)
    ]


def iter_spans(sentences, config):
    for start in range(len(sentences)):
        for end in range(start + 1, len(sentences) + 1):
            span = tuple(sentences[start:end])
            has_min_sentences = len(span) >= config.sentences
            if sum(map(len, span)) >= (
                config.min_words if has_min_sentences else config.long_words
            ):
                yield start, span
                if has_min_sentences:
                    break


def brute_force_dedup(rows, config):
    first_doc_by_span, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: precedence(row[0])):
        leading_whitespace, sentences = split_sentences(text or "", config)
        seen_in_doc, removed_indices = set(), set()
        for start, span in iter_spans(
            [tuple(tokenize_words(s)) for s in sentences], config
        ):
            if (
                span in seen_in_doc
                or first_doc_by_span.setdefault(span, doc_id) != doc_id
            ):
                removed_indices.update(range(start, start + len(span)))
            seen_in_doc.add(span)
        deduped_text = leading_whitespace + "".join(
            s for i, s in enumerate(sentences) if i not in removed_indices
        )
        result.append(
            (
                doc_id,
                len(sentences),
                len(removed_indices),
                None if text is None else deduped_text,
            )
        )
    return result


@pytest.mark.parametrize(
    "rule", [SpanConfig(), SpanConfig(sentences=2, min_words=1, long_words=9)]
)
def test_removed_sentences_match_brute_force(spark, rule):
    rng = random.Random(4)
    sentence_pool = [
        make_random_text(i, size) for i, size in enumerate([1, 2, 4, 6, 6, 9, 12, 35])
    ]

    def make_text():
        return "".join(
            rng.choice(sentence_pool) + rng.choice([". ", ".  ", ".\n", "\n", "? "])
            for _ in range(rng.randrange(12))
        )

    rows = [
        (i, make_text()) for i in rng.sample(range(500), 120)
    ] + make_edge_case_documents()
    result_df = find_repeated_sentences(
        make_documents_df(spark, rows), rule, block_bytes=3000
    )
    assert to_sorted_tuples(result_df.drop("spans")) == to_sorted_tuples(
        brute_force_dedup(rows, rule)
    )


@pytest.mark.parametrize("words_each", [1, 20, 60])
def test_keeps_duplicate_passage_only_in_lowest_id_document(spark, words_each):
    passage = "".join(
        f"{make_random_text(i, words_each)}. " for i in range(60 // words_each)
    )
    rows = [(i, f"Own {i}. {passage}The end {i}.") for i in (3, 1, 2)] + [(4, None)]
    result_df = remove_repeated_sentences(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [rows[1], (2, "Own 2. The end 2."), (3, "Own 3. The end 3."), (4, None)]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        with_conflicting_columns(make_documents_df(spark, expected))
    )


def test_detects_duplicate_passage_in_unpunctuated_text(spark):
    def make_text(doc_id):
        return f"{make_random_text(doc_id, 40)} {make_random_text(('passage', doc_id % 30), 75)} {make_random_text(-doc_id, 40)}"

    texts = {doc_id: make_text(doc_id) for doc_id in range(1, 61)}
    deduped_texts = dict(
        remove_repeated_sentences(make_documents_df(spark, texts.items())).collect()
    )
    assert all(deduped_texts[doc_id] == texts[doc_id] for doc_id in range(1, 31))
    for doc_id in range(31, 61):
        before = texts[doc_id].split()
        after = deduped_texts[doc_id].split()
        assert len(after) <= len(before) - 25
        assert after[:40] == before[:40] and after[-40:] == before[-40:]


def test_handles_empty_input(spark):
    assert find_repeated_sentences(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = repeated_sentences(spark, data_dir).drop("spans")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_dedup(rows, SpanConfig())
    )
