"""Plan sequence packing using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) minimises the fractional number of sequences needed to cover the demand
for every length. It is solved with multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each
length has a price, a knapsack finds the highest-priced configuration, a small amount of it is added
to the solution, and the prices of its lengths decay. Lengths that are hard to pack therefore become
relatively expensive and take priority in later configurations. The solution is rounded down to
whole sequences, and the remaining pieces are packed with best-fit decreasing.

The running time depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# (length, count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# The fractional solution is scaled by each of these factors and rounded; the best plan is kept.
_ROUNDING_FRACTIONS = (1.0, 0.95, 0.85, 0.7, 0.5)
_PRUNE_INTERVAL = 8
# Relative decrease in a length's price after a full step.
_PRICE_DECAY = 0.004


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, steps: int = 3000
) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly the pieces in ``histogram``.

    The solver runs roughly ``steps`` pricing iterations; more steps give a more precise solution.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lp_solution = solve_configuration_program(demand, steps)
    plans = (
        round_solution(lp_solution, demand, fraction)
        for fraction in _ROUNDING_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(plan.values()))


def solve_configuration_program(
    demand: np.ndarray, steps: int
) -> dict[Configuration, float]:
    """Return fractional sequence counts that cover ``demand``, the piece counts indexed by length."""
    lengths = np.arange(len(demand))
    num_lengths = np.count_nonzero(demand)
    # Maximum fraction of any length's demand that one step can cover.
    step_size = min(max(num_lengths / steps, 1e-3), 0.5)
    learning_rate = _PRICE_DECAY / step_size
    # Add a small jitter to break ties between the initial prices.
    log_weights = np.random.default_rng(0).uniform(0, 1e-6, len(demand))
    uncovered = demand.astype(float)

    solution: dict[Configuration, float] = defaultdict(float)
    while (is_active := uncovered > 1e-9 * demand).any():
        weights = np.zeros(len(demand))
        weights[is_active] = np.exp(
            log_weights[is_active] - log_weights[is_active].max()
        )
        configuration = solve_pricing_knapsack(lengths * weights, np.ceil(uncovered))
        selected, counts = np.array(configuration).T
        amount = (
            np.minimum(step_size * demand[selected], uncovered[selected]) / counts
        ).min()
        solution[configuration] += amount
        uncovered[selected] -= amount * counts
        log_weights[selected] -= learning_rate * amount * counts / demand[selected]
    return solution


def solve_pricing_knapsack(prices: np.ndarray, limits: np.ndarray) -> Configuration:
    """Solve the bounded knapsack by dynamic programming, to within the price of one token.

    Lengths are processed in descending order of price per token. Filling a partial solution's free
    space at the next price per token gives an upper bound on its value. A length is pruned if it
    fits in no partial solution whose bound exceeds the current best.
    """
    capacity = len(prices) - 1
    candidates = np.flatnonzero(prices > 0)
    candidates = candidates[np.argsort(-prices[candidates] / candidates)]
    free_spaces = np.arange(capacity, -1, -1) - 0.9
    best = np.zeros(capacity + 1)
    choices = []
    while len(candidates):
        for length in candidates[:_PRUNE_INTERVAL].tolist():
            remaining = min(int(limits[length]), capacity // length)
            count = 1
            while remaining:
                count = min(count, remaining)
                size = count * length
                with_item = best[:-size] + count * prices[length]
                without_item = best[size:]
                choices.append((length, count, with_item > without_item))
                np.maximum(without_item, with_item, out=without_item)
                remaining, count = remaining - count, 2 * count
        candidates = candidates[_PRUNE_INTERVAL:]
        if len(candidates):
            can_improve = (
                best + free_spaces * (prices[candidates[0]] / candidates[0]) > best[-1]
            )
            candidates = candidates[
                candidates <= can_improve.any() * (capacity - can_improve.argmax())
            ]

    selected, free_space = Counter(), capacity
    for length, count, is_better in reversed(choices):
        if free_space >= count * length and is_better[free_space - count * length]:
            selected[length] += count
            free_space -= count * length
    return _to_configuration(selected)


def round_solution(
    lp_solution: Mapping[Configuration, float], demand: np.ndarray, fraction: float
) -> dict[Configuration, int]:
    """Scale the solution by ``fraction``, round down, and pack the rest with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    sequences = _OpenSequences(capacity)
    for configuration, amount in lp_solution.items():
        available = min(remaining[length] // count for length, count in configuration)
        copies = min(math.floor(fraction * amount + 1e-6), available)
        sequences.add(configuration, copies)
        for length, count in configuration:
            remaining[length] -= copies * count
    for length in range(capacity, 0, -1):
        sequences.place(length, remaining[length])
    return sequences.plan()


def _to_configuration(counts_by_length: Mapping[int, int]) -> Configuration:
    return tuple(sorted(counts_by_length.items(), reverse=True))


class _OpenSequences:
    """Groups of sequences with the same configuration, sorted by free space."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._groups: list[tuple[int, Configuration, int]] = []

    def add(self, configuration: Configuration, copies: int) -> None:
        if copies:
            free_space = self._capacity - sum(
                length * count for length, count in configuration
            )
            bisect.insort(self._groups, (free_space, configuration, copies))

    def place(self, length: int, num_pieces: int) -> None:
        """Pack pieces by best fit, opening new sequences when no existing one has enough space."""
        while num_pieces:
            best_fit_index = bisect.bisect_left(self._groups, (length,))
            is_new = best_fit_index == len(self._groups)
            free_space, configuration, copies = (
                (self._capacity, (), num_pieces)
                if is_new
                else self._groups.pop(best_fit_index)
            )
            count = min(free_space // length, num_pieces)
            num_filled = min(copies, num_pieces // count)
            self.add(
                _to_configuration(
                    Counter(dict(configuration)) + Counter({length: count})
                ),
                num_filled,
            )
            self.add(configuration, 0 if is_new else copies - num_filled)
            num_pieces -= num_filled * count

    def plan(self) -> dict[Configuration, int]:
        totals: Counter[Configuration] = Counter()
        for _, configuration, copies in self._groups:
            totals[configuration] += copies
        return dict(totals)
