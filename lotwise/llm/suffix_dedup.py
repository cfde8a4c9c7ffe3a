"""Exact substring deduplication across documents using suffix arrays.

A *window* is ``length`` consecutive bytes of a text. The suffix arrays are sharded so that
identical windows are always in the same shard:

1. Each window is assigned a content-defined *anchor* covering just over half of its bytes
   (mod-sampling: Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share an anchor, and
   together they form an *excerpt*.
2. Anchors are counted across the corpus. Excerpts with a unique anchor cannot match and are
   skipped. The rest are partitioned by anchor. A hot anchor would skew its shard, so its windows
   are partitioned individually by their own hashes instead.
3. Each shard adds its suffixes to a logarithmic ``SuffixIndex`` in batches, by ascending
   ``doc_id``, and the matches are joined back to their documents.

Hashes are only used for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwise.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_column,
    hash_to_bucket,
    mix64,
    concat_ranges,
    run_offsets,
)
from lotwise.llm.blocks import BLOCK_BYTES, Block, Blocks, pack_records_by_key
from lotwise.llm.suffix_index import SuffixIndex
from lotwise.llm.tally import aggregate_by_key, read_block_totals
from lotwise.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    shard_count,
    materialize_rows,
    materialize_with_cleanup,
)
from lotwise.llm.text import SPANS_TYPE, Cuts, Texts, hash_windows, sliding_byte_windows

# A run of ``windows`` duplicate windows beginning at ``start``. If ``twin`` is set, each one is a
# duplicate only if the corresponding window in the run beginning at ``twin`` is.
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("twin", "<i4")])
_NO_DUPLICATE = -1
# Number of windows per anchor selection batch, small enough that positions fit in 16 bits.
_STRIDE = 60_000
_EXCERPTS_PER_BATCH = 200_000


@dataclass(frozen=True)
class SuffixSearchConfig:
    """Minimum match length and partitioning settings. Only ``length`` affects the results."""

    length: int = 50
    block_bytes: int = BLOCK_BYTES
    excerpts_per_shard: int = 250_000
    crowded_anchor: int = 50_000

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 4096:
            raise ValueError("The match length must be from 1 to 4096 bytes.")

    @property
    def seed_bytes(self) -> int:
        """The length of the seed substrings whose minimum hash determines a window's anchor."""
        return min(self.length, 7)

    @property
    def places(self) -> int:
        """The number of possible anchor offsets in a window, and the maximum windows per excerpt."""
        return max((self.length - self.seed_bytes + 1) // 2, 1)

    @property
    def excerpt_type(self) -> np.dtype:
        """The dtype of a shuffled excerpt. ``bytes`` is zero-padded and ends in the window count."""
        width = -(-(self.length + self.places + 1) // 8) * 8
        source_fields = [("doc", "<i8"), ("block", "<i8"), ("start", "<i4")]
        return np.dtype([("bytes", "u1", width), ("route", "<u8"), *source_fields])


def find_repeated_spans(
    docs: DataFrame, config: SuffixSearchConfig = SuffixSearchConfig()
) -> DataFrame:
    """Find each byte covered by a window that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept``
    bytes. Windows are matched against the original input and never cross document boundaries.
    Duplicates within a document, or between rows that share an id, are ignored. A text shorter than
    a window is left unchanged.
    """

    def build_report(block, matches):
        cuts = _compute_cuts(block, matches, config)
        return {
            "doc_id": block.rows["doc_id"],
            "n_bytes": np.diff(cuts.texts.bounds),
            "spans": cuts.spans(),
            "kept": cuts.remainder(),
        }

    blocks = Blocks.of(select_id_and_text(docs), config.block_bytes)
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return blocks.join(_find_matches(blocks, config), build_report, schema)


def remove_repeated_spans(
    docs: DataFrame, config: SuffixSearchConfig = SuffixSearchConfig()
) -> DataFrame:
    """Return all documents with the spans found by ``find_repeated_spans`` removed.

    Partially covered characters are removed entirely to keep the UTF-8 valid. Null texts stay null.
    """
    blocks = Blocks.of(docs, config.block_bytes)
    return blocks.rewrite(
        _find_matches(blocks, config),
        lambda block, matches: block.without(_compute_cuts(block, matches, config)),
    )


def _find_matches(blocks: Blocks, config: SuffixSearchConfig) -> DataFrame:
    """Compute and materialize the ``_MATCH_DTYPE`` records for every block."""
    bytes_per_excerpt = -(-2 * config.places // 3)
    estimated_excerpts = blocks.text_bytes / bytes_per_excerpt
    num_shards = shard_count(
        blocks.spark, estimated_excerpts, config.excerpts_per_shard
    )

    def count_anchors(block):
        _, _, anchors = _split_into_excerpts(Texts.of(block.rows["text"]), config)
        return np.unique(anchors, return_counts=True)

    def build_matches():
        counts_df = materialize_rows(
            aggregate_by_key(blocks, count_anchors, bytes_per_excerpt), "anchor-counts"
        )
        sharded_df = blocks.join(
            counts_df,
            lambda block, totals: _route_excerpts_to_shards(
                block, read_block_totals(totals), num_shards, config
            ),
            "shard long, records binary",
        )
        schema = "block long, records binary"
        return map_groups(
            sharded_df, ["shard"], lambda shard: _search_shard(shard, config), schema
        )

    return materialize_with_cleanup(blocks.spark, "matches", build_matches)


def _split_into_excerpts(
    texts: Texts, config: SuffixSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into excerpts and return each excerpt's start, window count and anchor hash."""
    u64_windows = sliding_byte_windows(texts.data, "<u8")
    num_bytes = len(texts.data)
    tail_lengths = np.minimum(np.diff(texts.bounds), config.length - 1)
    crosses_boundary = np.zeros(num_bytes, bool)
    crosses_boundary[concat_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = (
        True
    )

    batches = [np.empty((3, 0), np.int64)]
    for offset in range(0, num_bytes - config.length + 1, _STRIDE):
        num_windows = min(_STRIDE, num_bytes - config.length + 1 - offset)
        anchors = _find_anchor_positions(u64_windows[offset:], num_windows, config)
        anchors[crosses_boundary[offset : offset + num_windows]] = 0xFFFF
        runs = run_offsets(anchors)
        is_valid = ~crosses_boundary[offset + runs[:-1]]
        starts = runs[:-1][is_valid]
        anchor_starts = anchors[starts].astype(np.int64)
        batches.append(
            np.stack((offset + starts, np.diff(runs)[is_valid], offset + anchor_starts))
        )
    starts, counts, anchor_starts = np.concatenate(batches, axis=1)
    return (
        starts,
        counts,
        hash_windows(u64_windows, anchor_starts, config.length - config.places + 1),
    )


def _find_anchor_positions(
    u64_windows: np.ndarray, num_windows: int, config: SuffixSearchConfig
) -> np.ndarray:
    """Return the anchor start position for each of the first ``num_windows`` windows."""
    seeds_per_window = config.length - config.seed_bytes + 1
    positions = np.arange(num_windows + seeds_per_window - 1, dtype=np.uint16)
    # The shifted multiplier makes the bytes beyond a seed overflow out of the product.
    hashes = u64_windows[: len(positions)] * (
        GOLDEN_GAMMA << np.uint64(64 - 8 * config.seed_bytes)
    )
    minimizers = (hashes >> 48).astype(np.uint32) << 16 | positions
    covered = 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    seed_starts = minimizers.astype(np.uint16)
    return (
        seed_starts
        - (seed_starts - positions[:num_windows]) // config.places * config.places
    )


def _route_excerpts_to_shards(
    block: Block, anchor_totals: np.ndarray, num_shards: int, config: SuffixSearchConfig
) -> Columns:
    """Partition a block's excerpts by shard.

    Excerpts are deduplicated before the shuffle, keeping the first. The duplicates are emitted as
    matches, which pass through the shuffle under a negative shard id that encodes their block.
    """
    texts = Texts.of(block.rows["text"])
    starts, counts, anchors = _split_into_excerpts(texts, config)
    frequency = anchor_totals[np.unique(anchors, return_inverse=True)[1]]
    writer = _ExcerptWriter(block, texts, config)

    excerpt_batches = [np.empty(0, config.excerpt_type)]
    for batch in _iter_position_batches(
        (frequency > 1) & (frequency <= config.crowded_anchor), _EXCERPTS_PER_BATCH
    ):
        excerpt_batches.append(
            writer.distinct(starts[batch], counts[batch], anchors[batch])
        )
    for batch in _iter_position_batches(
        frequency > config.crowded_anchor, _EXCERPTS_PER_BATCH
    ):
        hot_excerpts = writer.distinct(starts[batch], counts[batch], anchors[batch])
        window_starts = concat_ranges(
            hot_excerpts["start"], _window_counts(hot_excerpts)
        )
        shard_keys = hash_windows(
            sliding_byte_windows(texts.data, "<u8"), window_starts, config.length
        )
        for indices in _iter_position_batches(
            np.ones(len(window_starts), bool), _EXCERPTS_PER_BATCH
        ):
            excerpt_batches.append(
                writer.distinct(
                    window_starts[indices], np.ones_like(indices), shard_keys[indices]
                )
            )

    excerpts = np.concatenate(excerpt_batches)
    matches = np.concatenate(writer.matches)
    payloads = [
        pack_records_by_key(
            "shard", hash_to_bucket(excerpts["route"], num_shards), excerpts
        ),
        pack_records_by_key("shard", np.full(len(matches), ~block.number), matches),
    ]
    return {
        name: pa.chunked_array([payload[name] for payload in payloads])
        for name in payloads[0]
    }


def _iter_position_batches(mask: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    positions = np.flatnonzero(mask)
    return (
        positions[start : start + batch_size]
        for start in range(0, len(positions), batch_size)
    )


class _ExcerptWriter:
    """Builds excerpt records from a block and records local duplicates in ``matches``."""

    def __init__(self, block: Block, texts: Texts, config: SuffixSearchConfig) -> None:
        self._block = block
        self._bounds = texts.bounds
        self._search = config
        self._width = config.excerpt_type["bytes"].itemsize
        self._windows = sliding_byte_windows(texts.data, f"V{self._width}")
        self.matches = [np.empty(0, _MATCH_DTYPE)]

    def distinct(
        self, starts: np.ndarray, counts: np.ndarray, shard_keys: np.ndarray
    ) -> np.ndarray:
        """Return deduplicated excerpt records, keeping the copy with the smallest document id."""
        content = self._windows[starts].view(np.uint8).reshape(-1, self._width)
        content *= np.arange(self._width) < (counts + self._search.length - 1)[:, None]
        content.view("<u2")[:, -1] = counts
        doc_ids = self._block.precedence()[
            np.searchsorted(self._bounds, starts, "right") - 1
        ]

        content_u64 = content.view("<u8")
        digests = np.zeros(len(starts), np.uint64)
        for column in content_u64.T:
            digests = mix64(digests + column)
        order = np.lexsort((doc_ids, digests))
        runs = run_offsets(digests[order])
        first_indices = np.empty_like(order)
        first_indices[order] = np.repeat(order[runs[:-1]], np.diff(runs))
        is_duplicate = first_indices != np.arange(len(first_indices))
        is_duplicate[is_duplicate] = (
            content_u64[is_duplicate] == content_u64[first_indices[is_duplicate]]
        ).all(axis=1)

        ref_starts = np.where(
            doc_ids[first_indices] < doc_ids, _NO_DUPLICATE, starts[first_indices]
        )
        self.matches.append(
            _build_match_records(
                starts[is_duplicate], counts[is_duplicate], ref_starts[is_duplicate]
            )
        )
        records = np.empty(np.count_nonzero(~is_duplicate), self._search.excerpt_type)
        records["bytes"], records["route"] = (
            content[~is_duplicate],
            shard_keys[~is_duplicate],
        )
        records["doc"], records["start"] = doc_ids[~is_duplicate], starts[~is_duplicate]
        records["block"] = self._block.number
        return records


def _search_shard(shard: pa.Table, config: SuffixSearchConfig) -> Columns:
    """Find a shard's windows that occur in an earlier document, and group the matches by block.

    The first pass indexes only the suffix at the start of each excerpt, to the full excerpt width,
    so one match resolves all of its windows. The second pass indexes the remaining windows.
    """
    shard_ids = shard["shard"].to_numpy()
    if shard_ids[0] < 0:
        return {"block": ~shard_ids, "records": shard["records"]}
    excerpts, _ = from_binary_column(shard["records"], config.excerpt_type)
    excerpts = excerpts.take(np.argsort(excerpts["doc"], kind="stable"))
    doc_ids = excerpts["doc"].copy()
    counts = _window_counts(excerpts)
    text = excerpts["bytes"].ravel()
    width = config.excerpt_type["bytes"].itemsize

    def occurs_in_earlier_doc(positions, depth):
        first_positions = SuffixIndex(text, depth).add_all(positions)
        return doc_ids[first_positions // width] < doc_ids[positions // width]

    is_full_match = occurs_in_earlier_doc(np.arange(len(excerpts)) * width, width)
    candidates = np.flatnonzero(~is_full_match)
    _, key_indices, key_counts = np.unique(
        excerpts["route"][candidates], return_inverse=True, return_counts=True
    )
    candidates = candidates[key_counts[key_indices] > 1]
    positions = concat_ranges(candidates * width, counts[candidates])
    positions = positions[occurs_in_earlier_doc(positions, config.length)]

    runs = run_offsets(positions - np.arange(len(positions)))
    match_starts = np.concatenate(
        (np.flatnonzero(is_full_match) * width, positions[runs[:-1]])
    )
    match_sizes = np.concatenate((counts[is_full_match], np.diff(runs)))
    excerpt_indices, offsets = np.divmod(match_starts, width)
    matches = _build_match_records(
        excerpts["start"][excerpt_indices] + offsets, match_sizes, _NO_DUPLICATE
    )
    return pack_records_by_key("block", excerpts["block"][excerpt_indices], matches)


def _compute_cuts(
    block: Block, match_table: pa.Table, config: SuffixSearchConfig
) -> Cuts:
    texts = Texts.of(block.rows["text"])
    matches, _ = from_binary_column(match_table["records"], _MATCH_DTYPE)
    confirmed = matches[matches["twin"] == _NO_DUPLICATE]
    conditional = matches[matches["twin"] != _NO_DUPLICATE]
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[concat_ranges(confirmed["start"], confirmed["windows"])] = True
    positions, ref_positions = (
        concat_ranges(conditional[name], conditional["windows"])
        for name in ("start", "twin")
    )
    # Propagate twice: a hot excerpt can reference windows that themselves reference other windows.
    for _ in range(2):
        is_duplicate[positions] = is_duplicate[ref_positions]
    starts = np.flatnonzero(is_duplicate)
    return texts.cuts(starts, starts + config.length)


def _window_counts(excerpts: np.ndarray) -> np.ndarray:
    return excerpts["bytes"][:, -2:].copy().view("<u2")[:, 0].astype(np.int64)


def _build_match_records(
    starts: np.ndarray, counts: np.ndarray, ref_starts: np.ndarray | int
) -> np.ndarray:
    records = np.empty(len(starts), _MATCH_DTYPE)
    records["start"], records["windows"], records["twin"] = starts, counts, ref_starts
    return records
