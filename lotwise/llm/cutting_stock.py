"""Cutting-stock solver for a histogram of item sizes (Gilmore and Gomory, 1961).

Runtime depends only on the bin capacity, not on the number of items.
"""

import numpy as np

_TOLERANCE = 1e-9


def plan_patterns(
    demand: np.ndarray, gap: float = 1e-3
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that exactly satisfy ``demand``.

    ``demand[s]`` is the number of items of size ``s``, the bin capacity is ``len(demand) - 1``, and
    a pattern counts a bin's items by size. The LP is solved to within ``gap`` of its optimum and
    rounded down. The remainder, less than one bin per pattern, is packed by first-fit decreasing.
    """
    remaining, plan = demand.astype(np.int64), []
    for pattern, fractional_bins in zip(*solve_lp_relaxation(demand, gap), strict=True):
        in_pattern = pattern > 0
        num_bins = min(
            int(fractional_bins + _TOLERANCE),
            int((remaining[in_pattern] // pattern[in_pattern]).min()),
        )
        if num_bins > 0:
            plan.append((pattern, num_bins))
            remaining -= num_bins * pattern
    return plan + _first_fit_decreasing(remaining)


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method with column generation, solving a knapsack over the dual prices
    for each entering column. Stops once the bin count is within ``gap`` of a lower bound: total
    item size over capacity, or the bin count over the best pattern's value (Farley, 1990).
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    basis = np.zeros((len(sizes), capacity + 1), np.int64)
    basis[np.arange(len(sizes)), sizes] = capacity // sizes
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ demand[sizes]
    lower_bound = sizes @ demand[sizes] / capacity
    # The iteration limit guards against cycling; every intermediate basis is feasible.
    for _ in range(50 * len(sizes)):
        pattern, pattern_value = solve_knapsack(sizes, basis_inv.sum(axis=0), capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / pattern_value)
        if bin_counts.sum() <= lower_bound * (1 + gap + _TOLERANCE):
            break
        nonzero_idx = np.flatnonzero(pattern[sizes])
        direction = (basis_inv[:, nonzero_idx] * pattern[sizes[nonzero_idx]]).sum(
            axis=1
        )
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin((bin_counts[candidates] + _TOLERANCE) / direction[candidates])
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
        basis[leaving], bin_counts[leaving], basis_inv[leaving] = (
            pattern,
            step,
            pivot_row,
        )
    return basis, bin_counts


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Return the best pattern and its value using unbounded knapsack dynamic programming.

    ``sizes`` must be sorted ascending, so that items dominated by smaller ones can be skipped.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for size, price in zip(sizes.tolist(), prices.tolist(), strict=True):
        if price <= best_value[size] + _TOLERANCE:
            continue
        # Binary splitting: trying 1, 2, 4, ... copies in turn covers every possible count.
        copies = 1
        while (weight := copies * size) <= capacity:
            value_with_item = best_value[:-weight] + copies * price
            last_item[weight:][value_with_item > best_value[weight:]] = size
            np.maximum(best_value[weight:], value_with_item, out=best_value[weight:])
            copies *= 2
    pattern = np.zeros(capacity + 1, np.int64)
    weight = capacity
    while size := last_item[weight]:
        pattern[size] += 1
        weight -= size
    return pattern, float(pattern[sizes] @ prices)


def _first_fit_decreasing(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    remaining, plan = demand.copy(), []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining) - 1
        for size in np.flatnonzero(remaining)[::-1].tolist():
            if size <= free_space:
                pattern[size] = min(remaining[size], free_space // size)
                free_space -= size * pattern[size]
        in_pattern = pattern > 0
        num_bins = int((remaining[in_pattern] // pattern[in_pattern]).min())
        plan.append((pattern, num_bins))
        remaining -= num_bins * pattern
    return plan
