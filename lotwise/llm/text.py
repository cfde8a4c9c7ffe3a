"""Text batches stored as flat byte arrays, with 64-bit word and n-gram hashing."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    from_binary_column,
    sizes_to_offsets,
    group_sums,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
)

_SPACE = ord(" ")
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate((data, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte span, given the 8-byte ``sliding_byte_windows`` of the data."""
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = concat_ranges(1, tail_counts) << 3
    tail_blocks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += group_sums(
        mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(tail_counts),
    )
    return hashes + sizes.astype(np.uint64) * GOLDEN_GAMMA


def hash_windows(windows: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash fixed-length byte spans. Faster than the general-purpose ``hash_spans``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, size, 8):
        hashes = mix64(
            hashes + (windows[starts + offset] & _LOW_BYTE_MASKS[min(size - offset, 8)])
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)


class RollingHash:
    """Rabin-Karp rolling hash over a sequence of hashes, with constant-time range queries."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._scales = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA_INVERSE))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each ``[start, end)`` range. Ranges with equal contents have equal hashes."""
        return (self._sums[ends] - self._sums[starts]) * self._scales[starts]


@dataclass(frozen=True)
class Words:
    """The words in a text batch. Words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets. ``octets`` holds the lowercased 8-byte windows.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    octets: np.ndarray

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram contained in a single text."""
        ngram_starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )
        return ngram_hashes(self.hashes, size)[ngram_starts], ngram_starts

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)


@dataclass(frozen=True)
class Texts:
    """A text batch stored as UTF-8 bytes. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        return cls(*from_binary_column(column, np.uint8))

    def words(self, translation_table: bytes = SPLIT_ON_WHITESPACE) -> Words:
        """Split the texts into words, ignoring ASCII case."""
        normalized = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != _SPACE
        continues_word = np.zeros(len(normalized) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        windows = sliding_byte_windows(normalized, "<u8")
        hashes = hash_spans(windows, starts, ends - starts)
        return Words(
            hashes, np.searchsorted(starts, self.bounds), starts, ends, windows
        )

    def cuts(self, starts: np.ndarray, ends: np.ndarray) -> "Cuts":
        """Merge overlapping or adjacent byte spans per text. Spans must be sorted by start."""
        max_ends = np.maximum.accumulate(ends)
        is_run_start = np.ones(len(starts) + 1, bool)
        is_run_start[1:-1] = starts[1:] > max_ends[:-1]
        is_run_start[np.searchsorted(starts, self.bounds)] = True
        run_bounds = np.flatnonzero(is_run_start)
        return Cuts(self, starts[run_bounds[:-1]], max_ends[run_bounds[1:] - 1])


SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Cuts:
    """Sorted, disjoint byte spans to be removed from a batch of texts."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def spans(self) -> pa.Array:
        """Return each text's ``[start, end)`` spans as ``SPANS_TYPE``, relative to that text."""
        bounds = np.searchsorted(self.starts, self.texts.bounds)
        text_starts = self.texts.bounds[offsets_to_group_ids(bounds)]
        fields = [self.starts - text_starts, self.ends - text_starts]
        spans = pa.StructArray.from_arrays(fields, ["start", "end"])
        return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)

    def remainder(self) -> pa.Array:
        """Return the bytes of each text with the spans removed."""
        boundaries = np.column_stack((self.starts, self.ends)).ravel()
        segment_sizes = np.diff(boundaries, prepend=0, append=len(self.texts.data))
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        removed_before = sizes_to_offsets(self.ends - self.starts)[
            np.searchsorted(self.starts, self.texts.bounds)
        ]
        return to_binary_column(
            self.texts.data[keep_mask], self.texts.bounds - removed_before
        )

    def whole_characters(self) -> "Cuts":
        """Expand the spans to UTF-8 character boundaries."""
        is_continuation = np.append(self.texts.data & 0xC0 == 0x80, False)
        is_continuation[self.texts.bounds] = False
        starts, ends = self.starts, self.ends
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        return self.texts.cuts(starts, ends)
