"""Bin packing by linear grouping, computed from a histogram of lengths.

Implements the scheme of Fernandez de la Vega and Lueker (1981). Pieces of equal length are
interchangeable, so a plan only records how often each layout of lengths occurs. Plan size and
planning cost depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


class Layout(NamedTuple):
    """A packing pattern of piece lengths, shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Layout]:
    """Compute layouts that exactly cover a histogram of piece lengths from 1 to ``capacity``."""
    remaining = Counter(histogram)
    layouts = (
        [Layout((capacity,), remaining.pop(capacity))] if remaining[capacity] else []
    )
    large = Counter(
        {
            size: remaining.pop(size)
            for size in list(remaining)
            if size > small_fraction * capacity
        }
    )
    configurations = solve_configurations(round_up_in_groups(large, n_groups), capacity)
    layouts += _fill_rounded_slots(configurations, large, capacity)
    return best_fit_decreasing(layouts, remaining + large, capacity)


def round_up_in_groups(histogram: Mapping[int, int], n_groups: int) -> Counter[int]:
    """Split sorted pieces into equal-count groups and round lengths up to each group's maximum."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([histogram[length] for length in lengths]).tolist()
    total = sum(histogram.values())
    rounded = Counter()
    for group in range(n_groups):
        start = total * group // n_groups
        end = total * (group + 1) // n_groups
        if end > start:
            rounded[lengths[bisect_left(cumulative_counts, end)]] += end - start
    return rounded


def solve_configurations(demand: Mapping[int, int], capacity: int) -> list[Layout]:
    """Minimize the sequence count for a few sizes using the simplex method with column generation.

    The fractional optimum is rounded down, which leaves at most one sequence per size unplanned.
    """
    sizes = np.array(sorted(demand), np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    solution = inverse @ np.array([demand[size] for size in sizes], float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step, pivot_row = (
            array[leaving] / direction[leaving] for array in (solution, inverse)
        )
        solution = np.maximum(solution - step * direction, 0)
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], inverse[leaving] = entering, step, pivot_row
    integer_solution = np.floor(solution + 1e-6).astype(np.int64).tolist()
    layouts = [
        Layout(tuple(np.repeat(sizes, counts)[::-1].tolist()), copies)
        for counts, copies in zip(basis, integer_solution, strict=True)
    ]
    return sorted((layout for layout in layouts if layout.copies), reverse=True)


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add each piece, longest first, to the fullest sequence it fits, opening a new one if needed."""
    bins = sorted((capacity - sum(layout.lengths), layout) for layout in layouts)
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect_left(bins, (length,))
            has_fit = index < len(bins)
            free_space, (lengths, copies) = (
                bins.pop(index) if has_fit else (capacity, Layout((), n_remaining))
            )
            per_bin = min(free_space // length, n_remaining)
            n_filled = min(copies, n_remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    Layout(lengths + (length,) * per_bin, n_filled),
                ),
            )
            if has_fit and n_filled < copies:
                insort(bins, (free_space, Layout(lengths, copies - n_filled)))
            n_remaining -= per_bin * n_filled
    return [layout for _, layout in bins]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the optimal count of each size."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist(), strict=True):
        if price > best_value[size]:
            while size <= capacity:
                np.maximum(
                    best_value[size:], best_value[:-size] + price, out=best_value[size:]
                )
                size, price = 2 * size, 2 * price
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while best_value[free_space] > _TOLERANCE:
        n_fitting = np.searchsorted(sizes, free_space, "right")
        best_index = np.argmax(
            best_value[free_space - sizes[:n_fitting]] + prices[:n_fitting]
        )
        counts[best_index] += 1
        free_space -= sizes[best_index]
    return counts


def _fill_rounded_slots(
    configurations: list[Layout], remaining: Counter[int], capacity: int
) -> list[Layout]:
    """Assign actual pieces to the rounded slots, decrementing ``remaining`` in place.

    Each slot gets the longest piece that fits, and the last slot can also use the space that
    rounding wasted in the others. Using a longer piece than planned leaves a shorter one for a
    later slot, so the plan stays feasible while the wasted space is reclaimed.
    """
    available, layouts = sorted(remaining), []
    for slots, copies in configurations:
        while copies:
            assigned, free_space = Counter(), capacity
            for slot_number, slot_size in enumerate(slots, 1):
                index = (
                    bisect_right(
                        available,
                        free_space if slot_number == len(slots) else slot_size,
                    )
                    - 1
                )
                while (
                    index >= 0
                    and assigned[available[index]] == remaining[available[index]]
                ):
                    index -= 1
                if index >= 0:
                    assigned[available[index]] += 1
                    free_space -= available[index]
            if not assigned:
                break
            repeats = min(
                copies,
                *(remaining[length] // count for length, count in assigned.items()),
            )
            layouts.append(Layout(tuple(assigned.elements()), repeats))
            copies -= repeats
            for length, count in assigned.items():
                remaining[length] -= count * repeats
                if not remaining[length]:
                    available.remove(length)
    return layouts
