"""All links between 64-bit fingerprints that differ in few bits.

Fingerprints sorted by Gray rank have neighbours that agree in long runs of bits. An index over
the sorted list keeps, for every group of neighbours, the bits that all of them share. Two groups
whose shared bits already differ too often hold no link, so they are passed over whole; only the
others are opened, down to single fingerprints.
"""

from __future__ import annotations

import numpy as np

BRANCHES = 8
# Pairs of groups looked at together, which bounds memory.
PAIRS_AT_ONCE = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order where neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def shared_bits(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of the index from single codes up to one group: (bits that are shared, their values)."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(levels[-1][0]) > 1:
        mask, bits = levels[-1]
        starts = np.arange(0, len(mask), BRANCHES)
        same = np.bitwise_and.reduceat(mask, starts)
        ones = np.bitwise_and.reduceat(bits, starts)
        zeros = np.bitwise_and.reduceat(~bits, starts)
        same &= ones | zeros
        levels.append((same, ones & same))
    return levels


def links_within(codes: np.ndarray, groups: np.ndarray, most_bits: int):
    """Yield arrays (i, j), i < j, of all rows in one group whose codes differ in few bits.

    ``codes`` are distinct within a group. Rows should be ordered by group and Gray rank; any
    order gives the same links.
    """
    levels = shared_bits(codes)
    first, last = [groups], [groups]
    for _ in levels[1:]:
        starts = np.arange(0, len(first[-1]), BRANCHES)
        first.append(np.minimum.reduceat(first[-1], starts))
        last.append(np.maximum.reduceat(last[-1], starts))
    waiting = [(len(levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    while waiting:
        level, i, j = waiting.pop()
        mask, bits = levels[level]
        differ = np.bitwise_count((bits[i] ^ bits[j]) & mask[i] & mask[j])
        near = (differ <= most_bits) & (first[level][j] <= last[level][i]) & (first[level][i] <= last[level][j])
        i, j = i[near], j[near]
        if level == 0:
            if (apart := i < j).any():
                yield i[apart], j[apart]
            continue
        below = len(levels[level - 1][0])
        step = PAIRS_AT_ONCE // BRANCHES**2
        for k in range(0, len(i), step):
            a = (i[k : k + step, None] * BRANCHES + np.arange(BRANCHES))[:, :, None]
            b = (j[k : k + step, None] * BRANCHES + np.arange(BRANCHES))[:, None, :]
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            real = (a <= b) & (b < below)
            waiting.append((level - 1, a[real], b[real]))


def forest(codes: np.ndarray, groups: np.ndarray, most_bits: int) -> np.ndarray:
    """For every row the first row that links lead to: as many links as rows say it all."""
    root = np.arange(len(codes))
    for i, j in links_within(codes, groups, most_bits):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root
