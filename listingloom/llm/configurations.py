"""Plan sequence packing from a histogram of item lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (LP) minimizes
the number of sequences needed to meet the demand for every length, allowing fractional configuration counts.
It is solved with multiplicative weights, following Garg and Könemann (1998): each length has a price, a knapsack
solver finds the highest-value configuration, a small amount of it is added to the solution, and the prices of its
lengths decay according to the fraction of their demand that was met.
Runtime depends only on the sequence capacity, not on the number of items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Total price decay as a length's full demand is met, and the minimum number of steps to meet it.
_DECAY = 0.002
_STEPS = 2
# Accept configurations within this relative tolerance of the best value without re-solving the knapsack.
_TOLERANCE = 0.001
# Long items are harder to pack, so their initial per-token price is higher. The high premium is for scarce short items.
_LOW_PREMIUM = 0.002
_HIGH_PREMIUM = 5
_MAX_SWEEPS = 11
_CORRECTION = 0.25


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration, allocating exactly ``demand[n]`` slots for length n.

    The capacity is the last index of ``demand``. Fractional amounts are rounded down, then up while items remain,
    starting with the fullest configurations. The few remaining items are packed using best-fit decreasing.
    """
    amounts = solve_relaxation(demand)
    remaining, plan = demand.copy(), Counter()
    fullest_first = sorted(
        amounts,
        key=lambda configuration: (-_tokens(configuration), -configuration[0][0]),
    )
    for round_func in (math.floor, math.ceil):
        for configuration in fullest_first:
            available = min(
                int(remaining[length]) // copies for length, copies in configuration
            )
            if (
                count := min(
                    available,
                    round_func(round(amounts[configuration], 6)) - plan[configuration],
                )
            ) > 0:
                plan[configuration] += count
                for length, copies in configuration:
                    remaining[length] -= count * copies
    return _add_by_best_fit(plan, remaining)


def solve_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Approximately solve the LP relaxation, returning fractional configuration counts that meet the demand.

    Run sweeps from different initial prices, stopping early if one is near the lower bound, and return the best.
    """
    solutions = []
    target_total = (1 + _TOLERANCE) * compute_lower_bound(demand) + 1
    for amounts in islice(_iter_sweep_solutions(demand), _MAX_SWEEPS):
        solutions.append(amounts)
        if amounts.total() <= target_total:
            break
    return min(solutions, key=Counter.total)


def compute_lower_bound(demand: np.ndarray) -> float:
    """Compute a lower bound on the sequence count of any fractional plan, following Martello and Toth (1990).

    For each k up to half the capacity, ignore items shorter than k. Items longer than ``capacity - k`` then each need
    their own sequence. The rest need space for all their tokens, and one sequence per item over half the capacity.
    """
    capacity = len(demand) - 1
    cumulative_items = np.append(0, np.cumsum(demand))
    cumulative_tokens = np.append(0, np.cumsum(demand * np.arange(len(demand))))
    min_lengths = np.arange(capacity // 2 + 1)
    n_dedicated = cumulative_items[-1] - cumulative_items[capacity - min_lengths + 1]
    n_shared = (
        cumulative_tokens[capacity - min_lengths + 1] - cumulative_tokens[min_lengths]
    ) / capacity
    return float(
        max(
            (n_dedicated + n_shared).max(),
            cumulative_items[-1] - cumulative_items[capacity // 2 + 1],
        )
    )


def _iter_sweep_solutions(demand: np.ndarray) -> Iterator[Counter[Configuration]]:
    """Yield solutions indefinitely, each from a different set of initial prices.

    Near-uniform per-token prices minimize padding when short items are plentiful. When they are scarce, steep prices
    reserve them for packing with long items. Later sweeps raise the prices of lengths in low-value configurations.
    """
    relative_lengths = np.arange(len(demand)) / (len(demand) - 1) * (demand > 0)
    prices = relative_lengths * (1 + _LOW_PREMIUM * relative_lengths)
    yield (amounts := _run_sweep(demand, prices.copy()))
    yield _run_sweep(demand, relative_lengths * (1 + _HIGH_PREMIUM * relative_lengths))
    while True:
        mean_values = np.zeros(len(demand))
        for configuration, amount in amounts.items():
            lengths, copies = np.array(configuration).T
            mean_values[lengths] += (
                (prices[lengths] @ copies) * amount * copies / demand[lengths]
            )
        prices *= np.exp(_CORRECTION * (1 - mean_values))
        yield (amounts := _run_sweep(demand, prices.copy()))


def _run_sweep(demand: np.ndarray, prices: np.ndarray) -> Counter[Configuration]:
    """Select the highest-value configurations until all demand is met, decaying ``prices`` in place."""
    remaining = demand.astype(float)
    amounts = Counter()
    while prices.any():
        # Prices only decrease, so the knapsack table remains an upper bound and can be reused across configurations.
        best_values = _solve_knapsack(prices)
        while configuration := _backtrack_configuration(prices, best_values):
            amount = min(
                min(remaining[length], demand[length] / _STEPS) / copies
                for length, copies in configuration
            )
            amounts[configuration] += amount
            for length, copies in configuration:
                remaining[length] -= amount * copies
                is_met = remaining[length] <= 1e-12 * demand[length]
                prices[length] *= (
                    0
                    if is_met
                    else math.exp(-_DECAY * amount * copies / demand[length])
                )
    return amounts


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the best total price for each capacity up to the maximum."""
    best_values = np.zeros(len(prices))
    for length in np.flatnonzero(prices).tolist():
        price = prices[length]
        while length < len(prices) and price > best_values[length]:
            np.maximum(
                best_values[length:],
                best_values[:-length] + price,
                out=best_values[length:],
            )
            length, price = 2 * length, 2 * price
    return best_values


def _backtrack_configuration(
    prices: np.ndarray, best_values: np.ndarray
) -> Configuration:
    """Reconstruct a near-optimal configuration at current prices, or return ``()`` if the knapsack table is stale."""
    free_space = len(prices) - 1
    total = 0.0
    lengths = Counter()
    while (is_candidate := prices[: free_space + 1] > 0).any():
        length = int(
            (
                (prices[: free_space + 1] + best_values[free_space::-1]) * is_candidate
            ).argmax()
        )
        lengths[length] += 1
        free_space = free_space - length
        total = total + prices[length]
    return (
        tuple(sorted(lengths.items(), reverse=True))
        if total >= (1 - _TOLERANCE) * best_values[-1]
        else ()
    )


def _add_by_best_fit(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the remaining items using best-fit decreasing, adding new sequences as needed."""
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - _tokens(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length in reversed(np.flatnonzero(remaining).tolist()):
        n_items = int(remaining[length])
        while n_items:
            index = bisect_left(groups, (length,))
            free_space, configuration, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), n_items)
            )
            copies = min(n_items, free_space // length)
            n_updated = min(count, n_items // copies)
            if configuration and n_updated < count:
                insort(groups, (free_space, configuration, count - n_updated))
            merged = Counter(dict(configuration)) + Counter({length: copies})
            insort(
                groups,
                (
                    free_space - copies * length,
                    tuple(sorted(merged.items(), reverse=True)),
                    n_updated,
                ),
            )
            n_items -= n_updated * copies
    final_plan = Counter()
    for _, configuration, count in groups:
        final_plan[configuration] += count
    return final_plan


def _tokens(configuration: Configuration) -> int:
    return sum(length * copies for length, copies in configuration)
