"""KD-tree over one shard's vectors, with best-first search for batches of nearby queries."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np

LEAF_SIZE = 128
QUERY_BATCH = 256
# Bounds and scores sum their terms in different orders, so floating-point rounding may differ.
_ROUNDING_TOLERANCE = 1e-9


class BoundingBox:
    """Minimum bounding box of a set of rows, split recursively at the median of its widest axis."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int):
        box_points = points[rows]
        self.rows = rows
        self.low = box_points.min(axis=0)
        self.high = box_points.max(axis=0)
        self.children: list[BoundingBox] = []
        if len(rows) > leaf_size:
            mid = len(rows) // 2
            order = rows[
                np.argpartition(box_points[:, np.argmax(self.high - self.low)], mid)
            ]
            self.children = [
                BoundingBox(points, part, leaf_size) for part in np.split(order, [mid])
            ]

    def leaves(self) -> Iterator[np.ndarray]:
        if not self.children:
            yield self.rows
        for child in self.children:
            yield from child.leaves()


class InnerProduct:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, box: BoundingBox) -> np.ndarray:
        return np.maximum(queries * box.low, queries * box.high).sum(axis=1)


class NegativeSquaredDistance:
    """Squared Euclidean distance, negated so that higher is better, as with the inner product."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return -np.stack(
            [np.square(queries - point).sum(axis=1) for point in points], axis=1
        )

    @staticmethod
    def bounds(queries: np.ndarray, box: BoundingBox) -> np.ndarray:
        return -np.square(queries - np.clip(queries, box.low, box.high)).sum(axis=1)


Metric = type[InnerProduct] | type[NegativeSquaredDistance]


class KdTree:
    def __init__(self, ids: np.ndarray, points: np.ndarray, metric: Metric):
        self._ids = ids
        self._points = points
        self._metric = metric
        self._root = BoundingBox(points, np.arange(len(points)), LEAF_SIZE)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k ids and scores, excluding its own id. Smaller ids win ties.

        Scores below the query's entry in `min_scores` are pruned. Unfilled slots score -inf.
        """
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.zeros((len(queries), k))
        for batch in BoundingBox(
            queries, np.arange(len(queries)), QUERY_BATCH
        ).leaves():
            ids[batch], scores[batch] = self._traverse(
                query_ids[batch], queries[batch], min_scores[batch], k
            )
        return ids, scores

    def _traverse(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Visit boxes best-first, pruning queries whose k-th score exceeds a box's upper bound."""
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), -np.inf)
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self._root, np.arange(len(queries)), np.inf)]
        while heap:
            *_, box, active, bounds = heapq.heappop(heap)
            active = active[
                bounds + _ROUNDING_TOLERANCE * (1 + np.abs(bounds))
                >= thresholds[active]
            ]
            if not len(active):
                continue
            for child in box.children:
                bounds = self._metric.bounds(queries[active], child)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if box.children:
                continue
            ids = self._ids[box.rows]
            scores = self._metric.scores(queries[active], self._points[box.rows])
            is_candidate = (scores >= thresholds[active, None]) & (
                ids != query_ids[active, None]
            )
            has_candidate = is_candidate.any(axis=1)
            active = active[has_candidate]
            scores = np.where(is_candidate, scores, -np.inf)[has_candidate]
            ids = np.hstack([top_ids[active], np.broadcast_to(ids, scores.shape)])
            scores = np.hstack([top_scores[active], scores])
            order = np.lexsort((ids, -scores))[:, :k]
            top_ids[active] = np.take_along_axis(ids, order, axis=1)
            top_scores[active] = np.take_along_axis(scores, order, axis=1)
            thresholds[active] = np.maximum(thresholds[active], top_scores[active, -1])
        return top_ids, top_scores
