"""Filling bins of one size with items of few sizes, by column generation.

The linear program asks how often to use each pattern (a multiset of sizes that fits in a bin) so
that all items are covered by the fewest bins. Patterns are made as they are needed: a knapsack
over the sizes, weighted with the program's current prices, finds the most useful new one.
"""

from __future__ import annotations

import numpy as np

# Stop once no solution can need fewer bins than this share below the current one.
TOLERANCE = 5e-4


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` (ascending) that fits, and its value."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room], choice[room] = value[room - 1], -1
        if k := fitting[room]:
            gains = worth[:k] + value[room - sizes[:k]]
            best = int(gains.argmax())
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(value[capacity]), pattern


def fractional_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, most_steps: int = 5000
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as columns, and how often to use each; every step leaves a valid answer."""
    per_bin = capacity // sizes
    patterns, inverse = np.diag(per_bin).astype(float), np.diag(1.0 / per_bin)
    times = demand / per_bin
    for _ in range(most_steps):
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ pattern
        ratios = np.full(len(sizes), np.inf)
        np.divide(times, change, out=ratios, where=change > 1e-9)
        out = int(ratios.argmin())
        if not np.isfinite(ratios[out]):
            break
        step = ratios[out]
        times = np.maximum(times - step * change, 0)
        times[out] = step
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns, times


def fill_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> items) with how many bins use each; together they hold every item once.

    Pattern uses are rounded down; what then remains, at most one bin's worth for each size, goes
    largest first into bins of its own.
    """
    order = np.argsort(sizes)
    sizes, left = np.asarray(sizes)[order], np.asarray(demand, dtype=np.int64)[order]
    if not len(sizes):
        return []
    bins: list[tuple[dict[int, int], int]] = []

    def use(pattern: np.ndarray, times: int) -> None:
        bins.append(({int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}, times))

    patterns, times = fractional_bins(sizes, left.astype(float), capacity)
    for pattern, uses in zip(patterns.T.round().astype(np.int64), times, strict=True):
        taken = pattern > 0
        uses = min(int(uses + 1e-6), int((left[taken] // pattern[taken]).min()))
        if uses > 0:
            left -= uses * pattern
            use(pattern, uses)
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        taken = pattern > 0
        uses = int((left[taken] // pattern[taken]).min())
        left -= uses * pattern
        use(pattern, uses)
    return bins
