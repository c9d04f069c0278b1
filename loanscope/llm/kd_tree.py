"""KD-tree for batched maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` exactly for integers, clipping to ``[-HIGHEST, HIGHEST]``."""
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    bound = (
        np.abs(left_floats).max(initial=0)
        * np.abs(right_floats).max(initial=0)
        * len(right)
    )
    if bound < 2**53:
        return (left_floats @ right_floats).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object), -HIGHEST, HIGHEST
    ).astype(np.int64)


@dataclass(frozen=True)
class _Node:
    """A tree node. ``box`` is the bounding box of ``rows``: per-dimension maxima, then minima."""

    rows: np.ndarray
    box: np.ndarray
    children: tuple[_Node, ...]


class KdTree:
    """KD-tree that splits at the median of the widest dimension until the points fit in a leaf."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        high, low = points.max(axis=0), points.min(axis=0)
        children = ()
        if len(rows) > self._leaf_size:
            split_dim = np.argmax(high.astype(np.float64) - low)
            mid = len(rows) // 2
            order = np.argpartition(points[:, split_dim], mid)
            children = (self._build(rows[order[:mid]]), self._build(rows[order[mid:]]))
        return _Node(rows, np.concatenate([high, low]), children)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` inner products.

        Ties go to the smaller id. Points with the query's own id or a score below its
        ``min_scores`` entry are excluded, and unfilled slots have the score ``LOWEST``. Nodes are
        visited best-first, and pruned for queries whose current ``k``-th score exceeds the node's
        upper bound.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), LOWEST)
        thresholds = np.maximum(min_scores, LOWEST + 1)
        # The upper bound uses a box's maximum where the query is positive, else its minimum.
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        heap, tiebreaker = [], count()

        def push_node(node: _Node, active: np.ndarray) -> None:
            bounds = inner_products(queries_by_sign[active], node.box)
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        def scan_leaf(leaf: _Node, active: np.ndarray) -> None:
            ids = self._ids[leaf.rows]
            scores = inner_products(queries[active], self._points[leaf.rows].T)
            is_candidate = (scores >= thresholds[active, None]) & (
                ids != query_ids[active, None]
            )
            has_candidate = is_candidate.any(axis=1)
            active = active[has_candidate]
            scores = np.where(is_candidate, scores, LOWEST)[has_candidate]
            all_ids = np.hstack([best_ids[active], np.broadcast_to(ids, scores.shape)])
            all_scores = np.hstack([best_scores[active], scores])
            top_k = np.lexsort((all_ids, ~all_scores))[:, :k]
            best_ids[active] = np.take_along_axis(all_ids, top_k, axis=1)
            best_scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])

        push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in node.children:
                push_node(child, active)
            if not node.children:
                scan_leaf(node, active)
        return best_ids, best_scores
