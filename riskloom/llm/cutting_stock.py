"""Solve the cutting-stock problem by column generation (Gilmore and Gomory).

The input is a histogram of lengths, so the problem has at most ``capacity`` constraints regardless of the item count.
A pattern gives the number of items of each length in a bin. The linear program (LP) minimizes the number of bins whose
patterns cover the histogram. It is solved by the revised simplex method with patterns generated on demand: a knapsack
pricing subproblem over the dual prices finds the patterns that would improve the objective.
"""

from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-9
_COLUMNS_PER_KNAPSACK = 32
_PIVOTS_PER_UPDATE = 32
_MAX_STALLED_ITERATIONS = 100


@dataclass(frozen=True)
class CuttingPlan:
    """The number of bins per pattern (a tuple of item lengths). No plan can use fewer than ``lower_bound`` bins."""

    bins: dict[tuple[int, ...], int]
    lower_bound: float
    generated_columns: int


def solve_cutting_stock(demand: np.ndarray, tolerance: float = 1e-4) -> CuttingPlan:
    """Pack exactly ``demand[length]`` items of each positive length into bins of capacity ``len(demand) - 1``.

    The LP relaxation is solved until the optimality gap is within the relative ``tolerance`` or one bin, or until 100
    consecutive pricing iterations improve it by less than that; ``lower_bound`` shows the remaining gap. The solution
    is rounded down, then up where remaining demand allows. The few leftover items are packed by first-fit decreasing.
    """
    remaining = np.array(demand, np.int64)
    remaining[0] = 0
    if not remaining.any():
        return CuttingPlan({}, 0.0, 0)
    patterns, amounts, lower_bound, num_generated = _solve_relaxation(
        remaining, tolerance
    )
    bins = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        lengths = np.flatnonzero(pattern)[::-1]
        if count := min(max_bins, int((remaining[lengths] // pattern[lengths]).min())):
            bins[tuple(np.repeat(lengths, pattern[lengths]).tolist())] += count
            remaining[lengths] -= count * pattern[lengths]

    for pattern, amount in zip(patterns, amounts, strict=True):
        allocate_bins(pattern, int(amount))
    for index in np.argsort(-(amounts % 1), kind="stable"):
        allocate_bins(patterns[index], round(amounts[index] % 1))
    while remaining.any():
        allocate_bins(_greedy_pattern(remaining), int(remaining.sum()))
    return CuttingPlan(dict(bins), lower_bound, num_generated)


def _solve_relaxation(
    demand: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray, float, int]:
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    # Perturb the demand slightly so that the simplex method doesn't stall on degenerate pivots.
    perturbed_demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-5, 1e-4, len(demand)
    )
    initial_bases = [
        _build_initial_basis(perturbed_demand, fill_with_pairs)
        for fill_with_pairs in (False, True)
    ]
    inverse = _BasisInverse(len(lengths))
    patterns = np.zeros((len(lengths), capacity + 1), np.int64)
    amounts = np.zeros(len(lengths))
    for length, pattern, amount in min(
        initial_bases, key=lambda basis: sum(amount for *_, amount in basis)
    ):
        index = np.searchsorted(lengths, length)
        patterns[index], amounts[index] = pattern, amount
        inverse.pivot(index, pattern[lengths])
    lower_bound = float(demand @ np.arange(capacity + 1)) / capacity
    num_generated = 0
    objectives = deque([np.inf], maxlen=_MAX_STALLED_ITERATIONS)

    while True:
        dual_prices = np.zeros(capacity + 1)
        dual_prices[lengths] = inverse.column_sums()
        best_value, columns = _price_patterns(dual_prices)
        # Dividing the prices by the best pattern's value makes them dual feasible (Farley's bound).
        lower_bound = max(lower_bound, float(dual_prices @ demand) / best_value)
        objectives.append(amounts.sum())
        if min(objectives[-1] - lower_bound, objectives[0] - objectives[-1]) <= max(
            1.0, tolerance * lower_bound
        ):
            return patterns, amounts, lower_bound, num_generated
        for items in columns:
            if (gain := dual_prices[items].sum() - 1) > _EPSILON:
                direction = inverse.times_units(np.searchsorted(lengths, items))
                candidates = np.flatnonzero(direction > 1e-7)
                leaving = candidates[
                    np.argmin(amounts[candidates] / direction[candidates])
                ]
                step = amounts[leaving] / direction[leaving]
                amounts = np.maximum(amounts - step * direction, 0)
                patterns[leaving], amounts[leaving] = (
                    np.bincount(items, minlength=capacity + 1),
                    step,
                )
                dual_prices[lengths] -= gain * inverse.pivot(leaving, direction)
                num_generated += 1


class _BasisInverse:
    """The inverse of the basis matrix. Rank-one updates are buffered and applied in a single matrix product."""

    def __init__(self, size: int) -> None:
        self.matrix = np.eye(size)
        self.columns, self.rows = np.zeros((2, _PIVOTS_PER_UPDATE, size))
        self.pending = 0

    def column_sums(self) -> np.ndarray:
        return self.matrix.sum(axis=0) - self.columns.sum(axis=1) @ self.rows

    def times_units(self, indices: np.ndarray) -> np.ndarray:
        """Multiply the inverse by the sum of the unit vectors at ``indices``."""
        return (
            self.matrix[:, indices].sum(axis=1)
            - self.rows[:, indices].sum(axis=1) @ self.columns
        )

    def pivot(self, leaving: int, direction: np.ndarray) -> np.ndarray:
        """Replace the ``leaving`` column of the basis and return the corresponding row of the updated inverse."""
        row = (self.matrix[leaving] - self.columns[:, leaving] @ self.rows) / direction[
            leaving
        ]
        self.columns[self.pending], self.rows[self.pending] = direction, row
        self.columns[self.pending, leaving] -= 1
        self.pending += 1
        if self.pending == _PIVOTS_PER_UPDATE:
            self.matrix -= self.columns.T @ self.rows
            self.columns[:], self.pending = 0, 0
        return row


def _build_initial_basis(
    demand: np.ndarray, fill_with_pairs: bool
) -> list[tuple[int, np.ndarray, float]]:
    """Greedily build a feasible triangular basis as a list of (exhausted length, pattern, amount) tuples."""
    remaining = demand.copy()
    available = np.where(demand > 0, len(demand), 0)
    basis = []
    while available.any():
        pattern = _greedy_pattern(available, remaining if fill_with_pairs else None)
        lengths = np.flatnonzero(pattern)
        limiting_length = lengths[np.argmin(remaining[lengths] / pattern[lengths])]
        amount = max(0.0, remaining[limiting_length] / pattern[limiting_length])
        basis.append((limiting_length, pattern, amount))
        remaining -= amount * pattern
        available[limiting_length] = 0
    return basis


def _greedy_pattern(
    available: np.ndarray, demand: np.ndarray | None = None
) -> np.ndarray:
    """Pack one bin, longest items first. If ``demand`` is given, try to finish with a pair that fills it exactly."""
    unused = available.copy()
    free_space = len(available) - 1
    while len(candidates := np.flatnonzero(unused[: free_space + 1])):
        unused[candidates[-1]] -= 1
        free_space -= candidates[-1]
        if demand is not None and not unused[free_space]:
            usable_demand = np.where(unused > 0, demand, 0)[: free_space + 1]
            pair_demand = np.minimum(usable_demand, usable_demand[::-1])[
                : (free_space + 1) // 2
            ]
            if (pair_demand > 0).any():
                unused[[pair_demand.argmax(), free_space - pair_demand.argmax()]] -= 1
                break
    return available - unused


def _price_patterns(dual_prices: np.ndarray) -> tuple[float, Iterator[list[int]]]:
    """Solve the unbounded knapsack and return its optimal value and the best patterns seeded with different lengths."""
    capacity = len(dual_prices) - 1
    # Model unused capacity as zero-value items of length one.
    values = np.where(dual_prices > 0, dual_prices, -np.inf)
    values[1] = max(values[1], 0.0)
    best_values = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        candidate_values = best_values[:size] + values[size:0:-1]
        prev_size = int(candidate_values.argmax())
        best_values[size], last_item[size] = (
            candidate_values[prev_size],
            size - prev_size,
        )

    def reconstruct_pattern(length: int) -> list[int]:
        items, free_space = [length], capacity - length
        while free_space:
            items.append(last_item[free_space])
            free_space -= items[-1]
        return items if dual_prices[1] > 0 else [item for item in items if item > 1]

    pattern_values = values + best_values[::-1]
    top_lengths = np.argsort(-pattern_values, kind="stable")[:_COLUMNS_PER_KNAPSACK]
    return best_values[capacity], map(
        reconstruct_pattern, top_lengths[pattern_values[top_lengths] > 1].tolist()
    )
