"""Nearest neighbours in one shard of unit vectors, by walking a pruned graph.

A node keeps an edge to a neighbour unless one it already keeps is much closer to that neighbour
than the node itself is: walking there first costs little. That leaves few edges in diverse
directions, and a search that always continues from the best nodes seen soon arrives.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 64
# How much closer a kept neighbour must be to make an edge needless (for squared distances).
SLACK = 1.44
PASSES = 2
# Nodes opened together in each step of a search, and queries searched together.
OPENED = 4
QUERIES_AT_ONCE = 512


def search(
    unit: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int = BEAM
) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` best nodes found, nearest first, and their distances.

    Distances are 1 - cosine; missing nodes are -1 at an infinite distance.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    entries = np.linspace(0, len(unit) - 1, min(8, len(unit))).astype(np.int32)
    ids = np.full((count, max(beam, len(entries))), -1, dtype=np.int32)
    far = np.full(ids.shape, np.inf, dtype=np.float32)
    ids[:, : len(entries)] = entries
    far[:, : len(entries)] = 1 - queries @ unit[entries].T
    opened = np.zeros(ids.shape, dtype=bool)
    while True:
        waiting = np.where(opened | (ids < 0), np.inf, far)
        best = np.argsort(waiting, axis=1)[:, :OPENED]
        useful = np.isfinite(waiting[rows, best])
        if not useful.any():
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            return ids[rows, order], far[rows, order]
        opened[rows, best] |= useful
        near = np.where(useful[:, :, None], graph[ids[rows, best]], -1).reshape(count, -1)
        near.sort(axis=1)
        new = near >= 0
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        new &= ~(near[:, :, None] == ids[:, None, :]).any(axis=2)
        distance = np.where(new, 1 - np.einsum("qnd,qd->qn", unit[near], queries), np.inf)
        ids, far = np.hstack([ids, np.where(new, near, -1)]), np.hstack([far, distance])
        opened = np.hstack([opened, np.zeros(near.shape, dtype=bool)])
        order = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        ids, far, opened = ids[rows, order], far[rows, order], opened[rows, order]


def prune(
    unit: np.ndarray, nodes: np.ndarray, ids: np.ndarray, far: np.ndarray, degree: int
) -> np.ndarray:
    """The edges each node keeps of its candidates ``ids``; unused places are -1."""
    rows = np.arange(len(nodes))
    open_ = np.isfinite(far) & (ids >= 0) & (ids != nodes[:, None])
    vectors = unit[ids]
    kept = np.full((len(nodes), degree), -1, dtype=np.int32)
    for k in range(degree):
        best = np.where(open_, far, np.inf).argmin(axis=1)
        left = open_[rows, best]
        if not left.any():
            break
        kept[left, k] = ids[rows, best][left]
        between = 1 - np.einsum("qnd,qd->qn", vectors, vectors[rows, best])
        open_ &= SLACK * between > far
        open_[rows, best] = False
    return kept


def build(unit: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """The neighbours of every node. Every node can be reached from every other one."""
    count = len(unit)
    ring = (np.arange(count, dtype=np.int32) + 1) % count
    graph = np.random.default_rng(0).integers(0, count, (count, degree + 1), dtype=np.int32)
    graph[:, -1] = ring
    for _ in range(PASSES):
        chosen = []
        for k in range(0, count, QUERIES_AT_ONCE):
            nodes = np.arange(k, min(k + QUERIES_AT_ONCE, count))
            chosen.append(prune(unit, nodes, *search(unit, graph, unit[nodes], beam), degree))
        graph[:, :-1] = np.vstack(chosen)
        # Edges also serve in the other direction, the nearest first, pruned like the others.
        start, place = np.nonzero(graph[:, :-1] >= 0)
        end = graph[start, place]
        length = 1 - np.einsum("nd,nd->n", unit[start], unit[end])
        order = np.lexsort([length, end])
        start, end, length = start[order], end[order], length[order]
        nth = np.arange(len(end)) - np.searchsorted(end, end)
        early = nth < 2 * degree
        ids = np.full((count, 2 * degree), -1, dtype=np.int32)
        far = np.full(ids.shape, np.inf, dtype=np.float32)
        ids[end[early], nth[early]], far[end[early], nth[early]] = start[early], length[early]
        for k in range(0, count, QUERIES_AT_ONCE):
            part = slice(k, k + QUERIES_AT_ONCE)
            own = graph[part, :-1]
            reach = 1 - np.einsum("qnd,qd->qn", unit[own], unit[part])
            fresh = ~(ids[part, :, None] == own[:, None, :]).any(axis=2)
            graph[part, :-1] = prune(
                unit,
                np.arange(k, min(k + QUERIES_AT_ONCE, count)),
                np.hstack([own, ids[part]]),
                np.hstack([np.where(own >= 0, reach, np.inf), np.where(fresh, far[part], np.inf)]),
                degree,
            )
    return graph
