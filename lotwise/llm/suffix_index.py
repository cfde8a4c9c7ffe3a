"""An incremental suffix index over one text, using the logarithmic method (Bentley and Saxe, 1980)."""

from dataclasses import dataclass

import numpy as np

from lotwise.llm.arrays import run_offsets
from lotwise.llm.text import sliding_byte_windows

BATCH_SUFFIXES = 1 << 13


@dataclass(frozen=True)
class SuffixArrayLevel:
    """A suffix array (text positions sorted by suffix) and the number of batches merged into it."""

    positions: np.ndarray
    batches: int


class SuffixIndex:
    """Indexes suffixes in batches, mapping each to the first with the same ``depth``-byte prefix.

    There is at most one level for each power of two, so after ``n`` batches a new batch is scanned
    against ``log n`` levels, and each suffix has been merged at most ``log n`` times.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._prefixes = sliding_byte_windows(text, f"S{depth}")
        self.levels: list[SuffixArrayLevel] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch and return each suffix's first match, or its own position if it is new."""
        order = np.argsort(self._prefixes[positions], kind="stable")
        runs = run_offsets(self._prefixes[positions[order]])
        suffix_array = positions[order[runs[:-1]]]

        first_positions = suffix_array.copy()
        for level in self.levels:
            matched_indices, match_positions = self._merge_scan(suffix_array, level)
            first_positions[matched_indices] = match_positions
        self._push(SuffixArrayLevel(suffix_array[first_positions == suffix_array], 1))

        result = np.empty_like(positions)
        result[order] = np.repeat(first_positions, np.diff(runs))
        return result

    def add_all(
        self, positions: np.ndarray, batch_size: int = BATCH_SUFFIXES
    ) -> np.ndarray:
        """Split the suffixes into batches and ``add`` them in the order given."""
        batches = np.split(positions, range(batch_size, len(positions), batch_size))
        return np.concatenate([self.add(batch) for batch in batches])

    def _merge_scan(
        self, suffix_array: np.ndarray, level: SuffixArrayLevel
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``suffix_array`` indices with a match in ``level``, and the matches' positions."""
        new_prefixes = self._prefixes[suffix_array]
        level_prefixes = self._prefixes[level.positions]
        ranks = np.searchsorted(level_prefixes, new_prefixes)
        in_bounds = np.flatnonzero(ranks < len(level_prefixes))
        matched_indices = in_bounds[
            level_prefixes[ranks[in_bounds]] == new_prefixes[in_bounds]
        ]
        return matched_indices, level.positions[ranks[matched_indices]]

    def _push(self, level: SuffixArrayLevel) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            combined = np.concatenate((self.levels.pop().positions, level.positions))
            # A stable sort finds the two sorted runs and merges them in linear time.
            level = SuffixArrayLevel(
                combined[np.argsort(self._prefixes[combined], kind="stable")],
                2 * level.batches,
            )
        self.levels.append(level)
