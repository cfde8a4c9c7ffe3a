"""Small NumPy idioms for the flat, variable-length data that tasks work on."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its odd increment and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Which of ``buckets`` equal ranges each 64-bit hash falls in, so order is preserved."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The group that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For integers, sorting is far quicker than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group of 64-bit integers, wrapping around; 0 for an empty group."""
    running = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[bounds])


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary cell per group, holding the bytes of its values."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    content = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """The values in a column of binary or text cells, and each cell's bounds. Null is empty."""
    cells = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if len(cells) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, content = cells.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(cells) + 1, cells.offset * 8)
    values = np.frombuffer(content[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
