"""Test tokenization, the cutting-stock solver and lossless sequence packing."""

import os
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwise.llm.cutting_stock import solve_knapsack, plan_patterns, solve_lp_relaxation
from lotwise.llm.inputs import read_corpus_table, load_tokenizer
from lotwise.llm.packing import build_sequences, pack_documents, assign_to_sequences
from lotwise.llm.queries import packed_pieces
from lotwise.llm.tokenizing import Encoder
from lotwise.sources.tables import create_literal_df
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\n", "\x0b", " ", "́", "\x1c", "'s", "Σ", "İ", "<|endoftext|>", "12", "Word"]
    + ["<|ENDOFTEXT|>", ".", ",", "J", "\u030c", "É"]
)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return load_tokenizer()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        text_ids.tolist()
        for ids, offsets in batches
        for text_ids in np.split(ids, offsets[1:-1])
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENT_STRATEGY | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_latin_letters_and_punctuation_match_full_text_encoding(encoder, plain_ids):
    texts = [f"{c} a{c} {c}b{c}. Word{c}{c} é{c}'" for c in map(chr, range(0x250))]
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text_ids, null_text_ids = encode_texts(
        Encoder.from_file(path, end_id=50256), ["two  spaces\n", None]
    )
    assert Tokenizer.from_file(path).decode(text_ids) == "two  spaces\n"
    assert null_text_ids == [50256]
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file(path, end_id=50256, by_word=True)


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_finds_optimal_pattern(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(2, 20), 4, replace=False))
    prices = rng.random(4)
    counts = np.array(list(product(range(11), repeat=4)))
    pattern, total_value = solve_knapsack(sizes, prices, 20)
    assert pattern @ np.arange(21) <= 20
    assert total_value == pytest.approx((counts[counts @ sizes <= 20] @ prices).max())


def test_column_generation_reaches_known_optimum():
    demand = np.zeros(101, np.int64)
    demand[[45, 36, 31, 14]] = 97, 610, 395, 211
    assert solve_lp_relaxation(demand, gap=0)[1].sum() == pytest.approx(452.25)


def test_plan_beats_first_fit_on_adversarial_input():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert sum(num_bins for _, num_bins in plan_patterns(demand)) == 900


@pytest.mark.parametrize("scale", [0, 1, 30, 10**9])
def test_rounded_patterns_meet_demand_exactly(scale):
    demand = np.random.default_rng(scale).integers(0, scale + 1, 65) * (
        np.arange(65) > 0
    )
    plan = plan_patterns(demand)
    assert all(0 < pattern @ np.arange(65) <= 64 for pattern, _ in plan)
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()


def test_packing_round_trips_all_documents(spark, encoder, plain_ids):
    rows = [
        (i, make_random_text(i, i % 70)) for i in range(150)
    ] + make_edge_case_documents()
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), encoder, 256
    )
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) <= 256

    ids_by_sequence = {}
    for sequence in build_sequences(packed_df, pad_id=7, capacity=256).collect():
        ids_by_sequence[sequence.sequence_id] = ids = np.frombuffer(
            sequence.ids, "<u4"
        ).tolist()
        assert len(ids) == (
            sequence.length if sequence.length.bit_count() == 1 else 256
        )
        assert set(ids[sequence.length :]) <= {7}
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            ids_by_sequence[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 256)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(Exception, match="length from 1 to 16"):
        assign_to_sequences(
            create_literal_df(
                spark, [(1, 0, 17)], "doc_id long, start long, length long"
            ),
            16,
        )


def test_handles_empty_input(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).isEmpty()


def test_packs_sample_corpus_with_low_padding_overhead(spark, data_dir, plain_ids):
    pieces = packed_pieces(spark, data_dir).collect()
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    ids_by_doc = {doc.doc_id: plain_ids(doc.text) for doc in docs}
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert max(lengths) <= 4096 and len(lengths) <= 1.01 * sum(lengths) / 4096 + 1
