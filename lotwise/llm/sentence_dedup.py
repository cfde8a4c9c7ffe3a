"""Corpus-wide deduplication of sentence spans.

Every span of a few consecutive sentences is hashed, and the hashes are joined across all documents
to find each span's first occurrence (as in Raffel et al., 2020). A sentence ends at a line break or
with a word ending in ``.``, ``!`` or ``?``. Spans are compared by a 64-bit hash of their words,
ignoring spacing and ASCII case.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    run_offsets,
)
from lotwise.llm.blocks import BLOCK_BYTES, Block, Blocks
from lotwise.llm.tally import aggregate_by_key, read_block_totals
from lotwise.llm.tasks import select_id_and_text, materialize_rows
from lotwise.llm.text import SPANS_TYPE, Cuts, RollingHash, Texts

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_BYTES_PER_SENTENCE = 50


@dataclass(frozen=True)
class SpanConfig:
    """Minimum span lengths for treating a match as a duplicate rather than a coincidence.

    A span is ``sentences`` consecutive sentences, extended until it has at least ``min_words``
    words. Fewer sentences also form a span if they have at least ``long_words`` words. This detects
    duplicate passages whether their sentences are very short or very long.

    Unpunctuated text, such as a transcript, would be a single sentence and only match in full. To
    avoid this, the word with the minimum hash in each window of ``run_on_words`` words in a sentence
    starts a new sentence. These boundaries are content-defined, so all copies of a passage split the
    same way. A duplicate of ``2 * run_on_words + long_words`` words is thus detected at any offset.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 25
    run_on_words: int = 25

    def __post_init__(self) -> None:
        if self.sentences < 1 or self.run_on_words < 1:
            raise ValueError(
                "A span needs a sentence or more, and a sentence a word or more."
            )


def find_repeated_sentences(
    docs: DataFrame, config: SpanConfig = SpanConfig(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the sentences covered by any duplicate span, excluding its first occurrence.

    Occurrences are ordered by document id and then position, so later repeats within a document are
    also removed. Rows that share an id are not deduplicated against each other. For each row, returns
    ``doc_id``, ``n_sentences``, the removed sentence count ``n_removed``, their byte ``spans`` and
    the remaining ``text``. A null text has no sentences and stays null.
    """

    def build_report(block, min_doc_ids):
        sentences = _BlockSentences(block, config)
        is_duplicate = sentences.repeated(min_doc_ids)
        cuts = sentences.cuts(is_duplicate)
        return {
            "doc_id": block.rows["doc_id"],
            "n_sentences": np.diff(sentences.bounds),
            "n_removed": group_sums(is_duplicate.astype(np.int64), sentences.bounds),
            "spans": cuts.spans(),
            "text": block.without(cuts)["text"],
        }

    blocks = Blocks.of(select_id_and_text(docs), block_bytes)
    schema = f"doc_id long, n_sentences long, n_removed long, spans {SPANS_TYPE}, text string"
    return blocks.join(_min_doc_id_per_span(blocks, config), build_report, schema)


def remove_repeated_sentences(
    docs: DataFrame, config: SpanConfig = SpanConfig(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return all documents with the sentences found by ``find_repeated_sentences`` removed."""

    def deduplicate_block(block, min_doc_ids):
        sentences = _BlockSentences(block, config)
        return block.without(sentences.cuts(sentences.repeated(min_doc_ids)))

    blocks = Blocks.of(docs, block_bytes)
    return blocks.rewrite(_min_doc_id_per_span(blocks, config), deduplicate_block)


def _min_doc_id_per_span(blocks: Blocks, config: SpanConfig) -> DataFrame:
    """Return the corpus-wide minimum document id for each distinct span in each block."""
    min_doc_ids_df = aggregate_by_key(
        blocks,
        lambda block: _BlockSentences(block, config).earliest(),
        _BYTES_PER_SENTENCE,
        np.minimum,
    )
    return materialize_rows(min_doc_ids_df, "first-documents")


def _find_long_sentence_breaks(
    hashes: np.ndarray, sentence_offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the indices of the minimum-hash words in each sliding window within a sentence."""
    starts = concat_ranges(
        sentence_offsets[:-1],
        np.maximum(np.diff(sentence_offsets) - window_size + 1, 0),
    )
    min_hashes = reduce(
        np.minimum, (hashes[starts + offset] for offset in range(window_size))
    )
    is_break = np.zeros(len(hashes), bool)
    for offset in range(window_size):
        is_break[starts[hashes[starts + offset] == min_hashes] + offset] = True
    return np.flatnonzero(is_break)


class _BlockSentences:
    """A block's sentences, and its spans sorted by hash, document and position."""

    def __init__(self, block: Block, config: SpanConfig) -> None:
        self._texts = texts = Texts.of(block.rows["text"])
        words = texts.words()
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[1:] = _IS_SENTENCE_TERMINATOR[texts.data[words.ends - 1]]
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
        ] = True
        is_start[words.bounds] = True
        is_start[
            _find_long_sentence_breaks(
                words.hashes, np.flatnonzero(is_start), config.run_on_words
            )
        ] = True
        sentence_offsets = np.flatnonzero(is_start)
        word_positions = concat_ranges(0, np.diff(sentence_offsets)).view(np.uint64)
        sentence_hashes = group_sums(
            mix64(words.hashes + word_positions * GOLDEN_GAMMA), sentence_offsets
        )

        self.bounds = np.searchsorted(sentence_offsets, words.bounds)
        self._starts, self._rows = words.starts[
            sentence_offsets[:-1]
        ], offsets_to_group_ids(self.bounds)

        sentence_ids = np.arange(len(sentence_hashes))
        text_ends = self.bounds[self._rows + 1]
        min_ends = np.searchsorted(
            sentence_offsets, sentence_offsets[:-1] + config.min_words
        )
        spans = [
            np.stack(
                (sentence_ids, np.maximum(sentence_ids + config.sentences, min_ends))
            )
        ]
        for size in range(1, config.sentences):
            long_starts = np.flatnonzero(
                sentence_offsets[size:] - sentence_offsets[:-size] >= config.long_words
            )
            spans.append(np.stack((long_starts, long_starts + size)))
        spans = np.concatenate(spans, axis=1)
        span_starts, span_ends = spans[:, spans[1] <= text_ends[spans[0]]]

        keys = mix64(RollingHash(sentence_hashes).of(span_starts, span_ends))
        doc_ids = block.precedence()[self._rows[span_starts]]
        order = np.lexsort((doc_ids, keys))
        self._keys = keys[order]
        self._docs = doc_ids[order]
        self._firsts = span_starts[order]
        self._sizes = (span_ends - span_starts)[order]

    def earliest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct span hashes and the minimum document id for each in this block."""
        run_starts = run_offsets(self._keys)[:-1]
        return self._keys[run_starts], self._docs[run_starts]

    def repeated(self, min_doc_ids: pa.Table) -> np.ndarray:
        """Return a mask of the sentences covered by a span that has an earlier occurrence."""
        is_duplicate = (
            read_block_totals(min_doc_ids)[
                offsets_to_group_ids(run_offsets(self._keys))
            ]
            < self._docs
        )
        row_ids = self._rows[self._firsts]
        is_duplicate[1:] |= (self._keys[1:] == self._keys[:-1]) & (
            row_ids[1:] == row_ids[:-1]
        )
        is_covered = np.zeros(len(self._rows), bool)
        is_covered[
            concat_ranges(self._firsts[is_duplicate], self._sizes[is_duplicate])
        ] = True
        return is_covered

    def cuts(self, is_removed: np.ndarray) -> Cuts:
        """Return the byte ranges of the removed sentences, including trailing whitespace."""
        next_starts = np.append(self._starts, len(self._texts.data))[1:]
        ends = np.minimum(next_starts, self._texts.bounds[self._rows + 1])
        return self._texts.cuts(self._starts[is_removed], ends[is_removed])
