"""Bin packing over a size histogram, with a cost independent of the number of items.

A *configuration* specifies how many items of each size go into one bin. Large items are planned as
copies of configurations using the Gilmore-Gomory linear program. Small items are then planned with
best-fit decreasing. Both plans are lists of ``PlacementRun``, which tasks apply to the actual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

Configuration = Counter[int]

_MIN_GAIN = 1e-4
_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 20


class PlacementRun(NamedTuple):
    """Assigns the items from ``first_item`` up to the next run to consecutive bins, ``per_bin`` each.

    Items are indexed in descending order of size.
    """

    first_item: int
    first_bin: int
    per_bin: int


def round_up_sizes(histogram: Mapping[int, int], n_groups: int) -> Counter[int]:
    """Split the items into equal-count groups and round each size up to its group's maximum."""
    sizes = sorted(histogram, reverse=True)
    cumulative_counts = np.cumsum([histogram[size] for size in sizes])
    n_items = sum(histogram.values())
    rounded = Counter()
    group_size = max(1, -(-n_items // n_groups))
    for start in range(0, n_items, group_size):
        rounded[sizes[np.searchsorted(cumulative_counts, start, "right")]] += min(
            group_size, n_items - start
        )
    return rounded


def plan_configurations(
    histogram: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Pack items with few distinct sizes: round down the LP solution, then pack the rest greedily."""
    if not histogram:
        return []
    greedy_plan = _pack_greedily(Counter(histogram), capacity)
    remaining, plan = Counter(histogram), []
    for configuration, weight in _solve_lp_relaxation(
        histogram, capacity, [c for c, _ in greedy_plan]
    ):
        if copies := min(
            int(weight + _TOLERANCE), _max_copies(configuration, remaining)
        ):
            remaining.subtract({size: n * copies for size, n in configuration.items()})
            plan.append((configuration, copies))
    plan += _pack_greedily(remaining, capacity)
    # With few items per size, the rounded LP solution can need more bins than the greedy plan.
    return _plan_to_runs(
        min(plan, greedy_plan, key=lambda candidate: sum(n for _, n in candidate)),
        histogram,
    )


def plan_best_fit(
    histogram: Mapping[int, int], free_space_counts: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Pack with best-fit decreasing: each item, largest first, goes in the tightest bin that fits.

    ``free_space_counts`` counts the open bins by free space. They are indexed by ascending free
    space, followed by new bins. Bins with equal free space are processed as a group, represented as
    ``(free space, first bin, bin count)``.
    """
    bin_groups, n_bins = [], 0
    for free_space, count in [
        *sorted(free_space_counts.items()),
        (capacity, sum(histogram.values())),
    ]:
        bin_groups.append((free_space, n_bins, count))
        n_bins += count
    runs, next_item = [], 0
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, first_bin, count = bin_groups.pop(
                bisect_left(bin_groups, (size,))
            )
            per_bin = min(free_space // size, remaining)
            bins_used = min(count, remaining // per_bin)
            runs.append(PlacementRun(next_item, first_bin, per_bin))
            next_item = next_item + bins_used * per_bin
            remaining = remaining - bins_used * per_bin
            insort(bin_groups, (free_space - per_bin * size, first_bin, bins_used))
            if bins_used < count:
                insort(
                    bin_groups, (free_space, first_bin + bins_used, count - bins_used)
                )
    return runs


def _plan_to_runs(
    plan: Sequence[tuple[Configuration, int]], histogram: Mapping[int, int]
) -> list[PlacementRun]:
    sizes = sorted(histogram, reverse=True)
    item_offsets = np.cumsum([0, *(histogram[size] for size in sizes)]).tolist()
    next_item = dict(zip(sizes, item_offsets, strict=False))
    next_bin = 0
    runs = []
    for configuration, copies in plan:
        for size, per_bin in configuration.items():
            runs.append(PlacementRun(next_item[size], next_bin, per_bin))
            next_item[size] += per_bin * copies
        next_bin += copies
    return sorted(runs)


def _max_copies(configuration: Configuration, remaining: Counter[int]) -> int:
    return min(remaining[size] // n for size, n in configuration.items())


def _pack_greedily(
    remaining: Counter[int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Build the fullest bin that holds the largest item, and repeat it while enough items remain."""
    sizes, plan = sorted(remaining, reverse=True), []
    for largest in sizes:
        while remaining[largest]:
            free_space = capacity - largest
            candidates = (
                size
                for size in sizes
                for _ in range(
                    min(remaining[size] - (size == largest), free_space // size)
                )
            )
            configuration = Counter(
                [largest, *_solve_subset_sum(candidates, free_space)]
            )
            copies = _max_copies(configuration, remaining)
            remaining.subtract({size: n * copies for size, n in configuration.items()})
            plan.append((configuration, copies))
    return plan


def _solve_subset_sum(items: Iterable[int], capacity: int) -> list[int]:
    """Return the subset with the largest sum within ``capacity``, preferring earlier items.

    Reachable sums are tracked in an integer bitset.
    """
    reachable, steps = 1, []
    for size in items:
        steps.append((size, reachable))
        reachable = (reachable | reachable << size) & ((2 << capacity) - 1)
        if reachable >> capacity:
            break
    subset, total = [], reachable.bit_length() - 1
    for size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            subset.append(size)
            total -= size
    return subset


def _solve_lp_relaxation(
    histogram: Mapping[int, int],
    capacity: int,
    initial_configurations: Sequence[Configuration],
) -> list[tuple[Configuration, float]]:
    """Minimize the bin count with fractional copies, using simplex with column generation.

    Every iteration is feasible, so hitting the iteration limit can only result in extra bins.
    """
    sizes = np.array(sorted(histogram))
    basis = np.diag(capacity // sizes).astype(float)
    basis_inverse = np.diag(1 / (capacity // sizes))
    weights = basis_inverse @ [histogram[size] for size in sizes]
    candidates = np.array(
        [
            [counts[size] for size in sizes.tolist()]
            for counts in initial_configurations
        ],
        float,
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        candidate_values = candidates @ dual_prices
        if candidate_values.max() < 1 + _MIN_GAIN:
            candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
            candidate_values = candidates @ dual_prices
            if candidate_values.max() < 1 + _MIN_GAIN:
                break
        entering = candidates[candidate_values.argmax()]
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            (weights[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row, weight = (
            basis_inverse[leaving] / direction[leaving],
            weights[leaving] / direction[leaving],
        )
        basis_inverse -= np.outer(direction, pivot_row)
        weights -= direction * weight
        basis[leaving], basis_inverse[leaving], weights[leaving] = (
            entering,
            pivot_row,
            weight,
        )
    return [
        (Counter(np.repeat(sizes, counts.astype(int)).tolist()), max(weight, 0.0))
        for counts, weight in zip(basis, weights, strict=True)
    ]


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration containing it (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(
        zip(sizes.tolist(), dual_prices, strict=True)
    ):
        if price > best_value[size]:
            for start in range(size, capacity + 1, size):
                capacities = slice(start, min(start + size, capacity + 1))
                candidate_values = (
                    best_value[start - size : capacities.stop - size] + price
                )
                last_item[capacities][candidate_values > best_value[capacities]] = index
                np.maximum(
                    best_value[capacities], candidate_values, out=best_value[capacities]
                )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        added_items = last_item[free_space[unfilled]]
        configurations[unfilled, added_items] += 1
        free_space[unfilled] -= sizes[added_items]
    return configurations
