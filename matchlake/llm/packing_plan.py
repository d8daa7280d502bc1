"""Sequence packing plans computed from a histogram of chunk lengths alone.

A *configuration* is a list of lengths that fit in one sequence. The configuration linear program
(LP) of Gilmore and Gomory (1961) minimizes the fractional number of sequences needed to cover the
histogram. It is solved by multiplicative weights: each length has a price that decays as its demand
is covered, and a knapsack finds the highest-value configurations. The solution is rounded, the LP
is solved again for the residual demand, and best-fit decreasing packs the last few chunks.

The running time depends on the sequence capacity, not on the number of chunks.
"""

import math
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's demand covered in one step.
_STEP = 0.5
# Covering a length's entire demand decays its price by a factor of exp(-_RATE).
_RATE = 0.3
# Between knapsack solves, use configurations within this fraction of the best value.
_SLACK = 0.1
_ROUNDS = 3


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, packing every chunk exactly once.

    ``histogram[n]`` is the number of chunks with ``n`` tokens, from 1 up to the sequence capacity.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(_ROUNDS):
        plan += _round_solution(solve_lp_relaxation(remaining), remaining)
    return pack_best_fit_decreasing(remaining, plan)


def solve_lp_relaxation(histogram: np.ndarray) -> Counter[Configuration]:
    """Return fractional sequence counts per configuration that cover the histogram."""
    capacity = len(histogram) - 1
    demand = histogram.tolist()
    uncovered = [float(count) for count in demand]
    solution = Counter()
    prices = [float(length) if count else 0.0 for length, count in enumerate(demand)]
    while any(prices):
        best_values, best_configs = solve_knapsack(np.array(prices))
        min_value = (1 - _SLACK) * best_values[capacity]
        for length in range(capacity, 0, -1):
            if (
                not prices[length]
                or prices[length] + best_values[capacity - length] < min_value
            ):
                continue
            lengths = (length, *best_configs[capacity - length])
            while (
                all(current_prices := [prices[n] for n in lengths])
                and sum(current_prices) >= min_value
            ):
                counts = Counter(lengths).items()
                step = min(
                    min(_STEP * demand[n], uncovered[n]) / count for n, count in counts
                )
                solution[tuple(sorted(lengths, reverse=True))] += step
                for n, count in counts:
                    uncovered[n] -= step * count
                    has_demand = uncovered[n] > 1e-9 * demand[n]
                    prices[n] *= (
                        math.exp(-_RATE * step * count / demand[n]) * has_demand
                    )
    return solution


def solve_knapsack(prices: np.ndarray) -> tuple[list[float], list[Configuration]]:
    """Solve the unbounded knapsack, returning the best value and configuration per capacity."""
    best_values = np.zeros(len(prices))
    best_configs = [()]
    for capacity in range(1, len(prices)):
        candidate_values = best_values[:capacity] + prices[capacity:0:-1]
        residual = int(candidate_values.argmax())
        best_values[capacity] = candidate_values[residual]
        best_configs.append(
            (capacity - residual, *best_configs[residual])
            if prices[capacity - residual]
            else best_configs[residual]
        )
    return best_values.tolist(), best_configs


def pack_best_fit_decreasing(
    histogram: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Add chunks to a plan, longest first, placing each in the fullest sequence it fits in."""
    capacity = len(histogram) - 1
    by_free_space = [Counter() for _ in histogram]
    for lengths, num_sequences in plan.items():
        by_free_space[capacity - sum(lengths)][lengths] = num_sequences
    by_free_space[capacity][()] = int(histogram.sum())
    for length in range(capacity, 0, -1):
        num_chunks = int(histogram[length])
        free_space = length
        while num_chunks:
            while not by_free_space[free_space]:
                free_space += 1
            lengths, num_sequences = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, num_chunks)
            num_filled = min(num_sequences, num_chunks // per_sequence)
            by_free_space[free_space - per_sequence * length][
                lengths + (length,) * per_sequence
            ] += num_filled
            if num_filled < num_sequences:
                by_free_space[free_space][lengths] = num_sequences - num_filled
            num_chunks -= num_filled * per_sequence
    return Counter(
        {
            config: count
            for group in by_free_space[:capacity]
            for config, count in group.items()
        }
    )


def _round_solution(
    solution: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round well-filled configurations to integer counts, updating ``remaining`` in place."""
    plan = Counter()
    total_tokens = sum(sum(config) * weight for config, weight in solution.items())
    total_sequences = solution.total()
    for lengths, weight in solution.most_common():
        if sum(lengths) + 1 > total_tokens / total_sequences:
            counts = Counter(lengths).items()
            num_sequences = min(
                max(round(weight), 1),
                *(int(remaining[n]) // count for n, count in counts),
            )
            plan[lengths] = num_sequences
            for n, count in counts:
                remaining[n] -= num_sequences * count
    return plan
