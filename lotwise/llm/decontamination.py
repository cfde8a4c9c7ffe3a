"""Benchmark contamination detection using greedy string tiling (Wise, 1993).

Documents and benchmark items are joined on seeds: n-grams of ``min_match`` words. A pair is tiled
if its shared seeds could reach the coverage threshold: the longest common runs of unmarked words
are repeatedly found with rolling Karp-Rabin hashes and marked. Coverage is the fraction of the
item's words that fall within tiles. Tiles may appear in any order, so reordered or lightly edited
passages are also detected.

Text is split into words on ASCII whitespace and punctuation. Matching is case-insensitive for A-Z.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from lotwise.llm.arrays import hash_to_bucket, distinct, concat_ranges, run_offsets
from lotwise.llm.tasks import (
    nest_row,
    select_id_and_text,
    map_batches,
    materialize_rows,
    iter_text_slices,
    unnest_row,
)
from lotwise.llm.text import SPLIT_ON_PUNCTUATION, RollingHash, Texts
from lotwise.operators.joins import lookup_join

_OVERLAPS_SCHEMA = (
    "digest binary, item_id long, coverage double, "
    "tiles array<struct<item_start: long, doc_start: long, words: long>>"
)

Tile = tuple[int, int, int]


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of at least ``min_match`` words must cover ``coverage`` of an item.

    The benchmark is broadcast in shards of about ``part_bytes``, with one corpus scan per shard.
    """

    min_match: int = 5
    coverage: float = 0.5
    part_bytes: int = 16 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Report the ``benchmark`` items (``item_id``, ``text``) found in each document.

    Returns ``doc_id``, ``contaminated`` and ``n_items`` per row, plus the ``item_id``, ``coverage``
    and ``tiles`` of the item with the highest coverage, breaking ties by smallest id. A clean
    document has coverage 0 and a null item. Each row is checked by its own text. Items that are
    null or shorter than ``min_match`` words never match, and duplicate item ids count once.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("lack"), "item_id", "coverage", "tiles")
    )
    item_matches_df = (
        _find_overlaps(docs, benchmark, config)
        .groupBy("digest", "item_id")
        .agg(best_match.alias("best"))
    )
    summary_df = item_matches_df.groupBy("digest").agg(
        count("*").alias("n"), F.min("best").alias("best")
    )
    digests_df = select_id_and_text(docs).select(
        "doc_id", _text_digest().alias("digest")
    )
    return lookup_join(digests_df, summary_df, "digest").select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag as contaminated."""
    contaminated_df = materialize_rows(
        _find_overlaps(docs, benchmark, config).select("digest").distinct(),
        "contaminated",
    )
    return unnest_row(
        lookup_join(
            nest_row(docs, digest=_text_digest()),
            contaminated_df,
            "digest",
            "left_anti",
        )
    )


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two word-hash sequences, returning ``(item start, text start, length)``, longest first.

    Matches of equal length are chosen by earliest start in the item, then in the text.
    """
    sequences = _TilingSequence(item), _TilingSequence(text)

    def has_match(length):
        return np.isin(sequences[0].runs(length)[1], sequences[1].runs(length)[1]).any()

    tiles, max_length = [], min(len(item), len(text))
    while max_length >= min_match and has_match(min_match):
        length = max_length if has_match(max_length) else min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_match(mid) else (length, mid - 1)
            )
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


class _TilingSequence:
    """A word-hash sequence that tracks tiled words and computes Karp-Rabin hashes of the rest."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hashes = RollingHash(words)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every unmarked run of ``length`` words."""
        marked_cumsum = np.concatenate(([0], np.cumsum(self.marked)))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.of(starts, starts + length)


def _mark_matches(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> list[Tile]:
    starts_by_hash, tiles = defaultdict(deque), []
    for start, run_hash in zip(
        *(array.tolist() for array in text.runs(length)), strict=True
    ):
        starts_by_hash[run_hash].append(start)
    for start, run_hash in zip(
        *(array.tolist() for array in item.runs(length)), strict=True
    ):
        item_span = slice(start, start + length)
        while starts_by_hash[run_hash] and not item.marked[item_span].any():
            text_start = starts_by_hash[run_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append((start, text_start, length))
    return tiles


class _SeedIndex:
    """An inverted index from seed hashes to their positions in a set of benchmark items."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        words = Texts.of(items["text"]).words(SPLIT_ON_PUNCTUATION)
        self._rule = config
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._bounds = words.bounds
        seeds, positions = words.ngrams(config.min_match)
        order = np.argsort(seeds)
        self._runs = run_offsets(seeds[order])
        self._seeds = seeds[order[self._runs[:-1]]]
        self._places = positions[order]
        # A hash-bucket prefilter rejects most n-grams before the binary search.
        self._maybe = np.zeros(32 * len(self._seeds) + 1, bool)
        self._maybe[hash_to_bucket(self._seeds, len(self._maybe))] = True

    def overlaps(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int | None, float, list[Tile]]]:
        """Yield ``(row index, item id, coverage, tiles)`` for each item found in each text."""
        words = Texts.of(texts).words(SPLIT_ON_PUNCTUATION)
        hashes, starts = words.ngrams(self._rule.min_match)
        candidates = np.flatnonzero(
            self._maybe[hash_to_bucket(hashes, len(self._maybe))]
        )
        seed_ids = np.minimum(
            np.searchsorted(self._seeds, hashes[candidates]), len(self._seeds) - 1
        )
        is_match = self._seeds[seed_ids] == hashes[candidates]
        seed_ids = seed_ids[is_match]
        starts = starts[candidates[is_match]]
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for lo, hi in pairwise(run_offsets(row_indices)):
            doc_start, doc_end = words.bounds[row_indices[lo] : row_indices[lo] + 2]
            tiling_args = (
                words.hashes[doc_start:doc_end],
                seed_ids[lo:hi],
                starts[lo:hi] - doc_start,
            )
            for overlap in self._tile_text(*tiling_args):
                yield int(row_indices[lo]), *overlap

    def _tile_text(
        self, words: np.ndarray, seed_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int | None, float, list[Tile]]]:
        seed_length = self._rule.min_match
        matched_seeds = distinct(seed_ids)
        counts = self._runs[matched_seeds + 1] - self._runs[matched_seeds]
        seed_positions = self._places[concat_ranges(self._runs[matched_seeds], counts)]
        order = np.argsort(seed_positions)
        seed_positions = seed_positions[order]
        matched_seeds = np.repeat(matched_seeds, counts)[order]
        item_indices = np.searchsorted(self._bounds, seed_positions, "right") - 1
        offsets = run_offsets(item_indices)
        item_indices = item_indices[offsets[:-1]]
        # An item's coverage by shared seeds is an upper bound on its coverage by tiles.
        covered_lengths = np.minimum(
            np.diff(seed_positions, append=seed_positions[-1] + seed_length),
            seed_length,
        )
        item_lengths = self._bounds[item_indices + 1] - self._bounds[item_indices]
        is_candidate = (
            np.add.reduceat(covered_lengths, offsets[:-1]) / item_lengths
            >= self._rule.coverage
        )

        for idx in np.flatnonzero(is_candidate):
            match_starts = starts[
                np.isin(seed_ids, matched_seeds[offsets[idx] : offsets[idx + 1]])
            ]
            # Only words covered by these seeds can match. A sentinel separates non-adjacent spans.
            covered = distinct(
                concat_ranges(match_starts, np.full(len(match_starts), seed_length))
            )
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            span_words, doc_positions = np.insert(words[covered], gaps, 0), np.insert(
                covered, gaps, -1
            )
            item_words = self._words[
                self._bounds[item_indices[idx]] : self._bounds[item_indices[idx] + 1]
            ]
            tiles = [
                (i, int(doc_positions[d]), n)
                for i, d, n in greedy_string_tiling(item_words, span_words, seed_length)
            ]
            coverage = sum(length for _, _, length in tiles) / len(item_words)
            if coverage >= self._rule.coverage:
                yield self._ids[item_indices[idx]], coverage, tiles


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit(""))))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return one row per matching document and benchmark item, keyed by text digest."""
    columns = col("item_id").cast("long").alias("item_id"), col("text").alias("text")
    items_df = benchmark.select(*columns).distinct()
    total_bytes = (
        items_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    num_shards = total_bytes // config.part_bytes + 1
    texts_df = select_id_and_text(docs).select(_text_digest().alias("digest"), "text")

    def search_shard(shard_id):
        shard_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(shard_items, config)
        )

        def scan_batch(batch):
            for rows in (
                batch[row_slice] for row_slice in iter_text_slices(batch["text"])
            ):
                if overlaps := list(broadcast_index.value.overlaps(rows["text"])):
                    row_indices, item_ids, coverage, tiles = map(
                        list, zip(*overlaps, strict=True)
                    )
                    digests = rows["digest"].take(row_indices)
                    yield dict(
                        digest=digests, item_id=item_ids, coverage=coverage, tiles=tiles
                    )

        overlaps_df = materialize_rows(
            map_batches(texts_df, scan_batch, _OVERLAPS_SCHEMA), "benchmark-overlaps"
        )
        broadcast_index.unpersist()
        return overlaps_df

    return reduce(DataFrame.union, map(search_shard, range(num_shards)))
