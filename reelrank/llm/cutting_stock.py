"""Cutting-stock solver for a histogram of lengths, based on Gilmore and Gomory (1961).

The problem size depends only on the sequence capacity, not on the number of documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Column generation stops once the optimality gap is within either tolerance. The absolute gap is
# measured in sequences.
_RELATIVE_GAP = 2e-4
_ABSOLUTE_GAP = 0.05
# Guard against stalling. Every intermediate basis is feasible, so stopping early drops no items.
_MAX_PRICING_ROUNDS = 1000
_PIVOTS_PER_CANDIDATE = 4
_DUAL_SMOOTHING = 0.9
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A cutting pattern: item counts per size in one sequence, and how many sequences use it."""

    counts: np.ndarray
    repeats: int


def build_size_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending size classes and their demands. Items use the smallest class that fits.

    While there are more than ``max_classes``, the class that adds the least padding when merged
    into the next larger one is merged.
    """
    sizes = np.flatnonzero(histogram)
    demands = histogram[sizes]
    while len(sizes) > max_classes:
        merge_idx = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_idx + 1] += demands[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demands = np.delete(demands, merge_idx)
    return sizes, demands


def solve_integer_patterns(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[Pattern]:
    """Meet the demands exactly by rounding down the LP solution and greedily packing the rest."""
    if not len(sizes):
        return []
    patterns, remaining = [], demands.astype(np.int64)
    columns, amounts = solve_lp_relaxation(sizes, demands, capacity)
    for counts, amount in zip(columns.T, amounts):
        if repeats := min(
            int(amount + _EPSILON), _max_pattern_repeats(counts, remaining)
        ):
            patterns.append(Pattern(counts, repeats))
            remaining -= repeats * counts
    return [*patterns, *_pack_longest_first(sizes, remaining, capacity)]


def solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the fractional sequence count, returning patterns (as columns) and their amounts.

    Uses the revised simplex method with column generation, where the dual prices define a knapsack
    pricing problem. The duals oscillate, so they are smoothed towards each size's fraction of the
    capacity for as long as that still yields improving patterns (Wentges, 1997).
    """
    max_counts = np.minimum(capacity // sizes, demands)
    basis = np.diag(max_counts)
    basis_inv = np.diag(1 / max_counts)
    amounts = demands / max_counts
    stability_center = sizes / capacity
    smoothing = _DUAL_SMOOTHING
    lower_bound = stability_center @ demands
    candidates = np.array(
        [counts for counts, _ in _pack_longest_first(sizes, demands, capacity)], float
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        for _ in range(_PIVOTS_PER_CANDIDATE * len(candidates)):
            candidate_values = candidates @ basis_inv.sum(axis=0)
            if candidate_values.max() <= 1 + _EPSILON:
                break
            _pivot(basis, basis_inv, amounts, candidates[np.argmax(candidate_values)])
        duals = basis_inv.sum(axis=0)
        objective = amounts.sum()
        prices = smoothing * stability_center + (1 - smoothing) * duals
        candidates = solve_pricing_problem(sizes, demands, prices, capacity).astype(
            float
        )
        lower_bound = max(lower_bound, prices @ demands / (candidates[0] @ prices))
        if objective - lower_bound <= max(_ABSOLUTE_GAP, _RELATIVE_GAP * objective):
            break
        if (candidates @ duals).max() <= 1 + _EPSILON:
            smoothing = max(0, 3 * smoothing - 2)
    return basis, amounts


def solve_pricing_problem(
    sizes: np.ndarray, demands: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the bounded knapsack pricing problem with a single dynamic programming table.

    Returns the optimal pattern, followed by one heuristic pattern seeded with each size.
    """
    best_values = np.zeros(capacity + 1)
    choices = []
    for size_idx in np.flatnonzero(prices > 0):
        # Binary splitting: bundles of 1, 2, 4, ... items can sum to any count up to the demand.
        remaining = min(demands[size_idx], capacity // sizes[size_idx])
        bundle_count = 1
        while bundle_count := min(bundle_count, remaining):
            weight = bundle_count * sizes[size_idx]
            values_with_bundle = best_values[:-weight] + bundle_count * prices[size_idx]
            is_selected = np.concatenate(
                [np.zeros(weight, bool), values_with_bundle > best_values[weight:]]
            )
            np.maximum(
                best_values[weight:], values_with_bundle, out=best_values[weight:]
            )
            choices.append((size_idx, bundle_count, is_selected))
            remaining = remaining - bundle_count
            bundle_count = 2 * bundle_count

    patterns = np.eye(len(sizes) + 1, len(sizes), -1, np.int64) * (sizes <= capacity)
    free_capacity = capacity - patterns @ sizes
    for size_idx, bundle_count, is_selected in reversed(choices):
        added_counts = bundle_count * is_selected[free_capacity]
        patterns[:, size_idx] += added_counts
        free_capacity -= added_counts * sizes[size_idx]
    return np.minimum(patterns, demands)


def _pack_longest_first(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[Pattern]:
    """Greedily build patterns, seeding each with the longest remaining item.

    Short items are deferred because they are the easiest to fit.
    """
    remaining = demands.astype(np.int64)
    while remaining.any():
        longest_mask = np.arange(len(sizes)) == np.flatnonzero(remaining)[-1]
        free_capacity = capacity - sizes @ longest_mask
        counts = (
            longest_mask
            + solve_pricing_problem(
                sizes, remaining - longest_mask, sizes**1.02, free_capacity
            )[0]
        )
        yield (pattern := Pattern(counts, _max_pattern_repeats(counts, remaining)))
        remaining -= pattern.repeats * counts


def _max_pattern_repeats(counts: np.ndarray, demands: np.ndarray) -> int:
    return int((demands[counts > 0] // counts[counts > 0]).min())


def _pivot(
    basis: np.ndarray,
    basis_inv: np.ndarray,
    amounts: np.ndarray,
    entering_column: np.ndarray,
) -> None:
    """Pivot the entering column into the basis, updating the arrays in place."""
    direction = basis_inv @ entering_column
    # The small offset breaks ratio test ties in favor of a large pivot, for numerical stability.
    ratios = (amounts + _EPSILON**2) / np.maximum(direction, _EPSILON)
    leaving = np.argmin(np.where(direction > _EPSILON, ratios, np.inf))
    step = amounts[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    basis_inv -= np.outer(direction, pivot_row)
    np.maximum(amounts - step * direction, 0, out=amounts)
    basis[:, leaving], basis_inv[leaving], amounts[leaving] = (
        entering_column,
        pivot_row,
        step,
    )
