"""Batched maximum inner product search using branch and bound (Ram and Gray, 2012).

For a query q, scores in a ball with center c and radius r are bounded by dot(q, c) + r|q|. Nodes
are visited best-first by that upper bound, and pruned for any query whose current k-th best result
they cannot beat. Vectors are integer-valued, so scores and ties are exact.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillhouse.errors import InvalidArgument
from tillhouse.llm.arrays import run_offsets

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Relative tolerance that covers floating-point rounding in the bounds.
_TOLERANCE = 1e-9


class TopKAccumulator:
    """Tracks each query's top ``k`` results and the threshold a new candidate must beat.

    The threshold is the k-th best result from this or another shard. A candidate beats it with a
    higher score, or with an equal score and a smaller id.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores = np.full((len(threshold_scores), k), NO_SCORE)
        self.ids = np.full((len(threshold_scores), k), NO_ID)
        self._bar_scores = threshold_scores.copy()
        self._bar_ids = threshold_ids.copy()

    def within_reach(
        self, queries: np.ndarray, bounds: np.ndarray, min_id: int
    ) -> np.ndarray:
        """Check which queries' thresholds could be beaten, given score bounds and a minimum id."""
        return bounds >= self._bar_scores[queries] + (min_id > self._bar_ids[queries])

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k from a score matrix with one row per query and one column per id."""
        row, column = np.nonzero(scores >= self._bar_scores[queries, None])
        query = queries[row]
        vector_id = ids[column]
        score = scores[row, column]
        accepted = (score > self._bar_scores[query]) | (
            vector_id < self._bar_ids[query]
        )
        updated = np.unique(query[accepted])
        k = self.ids.shape[1]
        query = np.append(query[accepted], np.repeat(updated, k))
        vector_id = np.append(vector_id[accepted], self.ids[updated])
        score = np.append(score[accepted], self.scores[updated])
        order = np.lexsort((vector_id, ~score, query))
        top_k = order[run_offsets(query[order])[:-1, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = score[top_k], vector_id[top_k]
        full = updated[self.scores[updated, -1] != NO_SCORE]
        self._bar_scores[full], self._bar_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )


@dataclass(frozen=True, eq=False)
class _Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple


class BallTree:
    """A ball tree over integer vectors, with at most ``leaf_size`` vectors per leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._points = vectors.astype(np.float64)
        self._root = self._build(np.argsort(ids))

    def _build(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        centroid = points.mean(axis=0)
        distances = np.linalg.norm(points - centroid, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centroid)
        )
        children = ()
        if len(rows) > self._leaf_size:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            split_order = np.argsort(points @ (pivot_a - pivot_b), kind="stable")
            children = tuple(map(self._build, np.array_split(rows[split_order], 2)))
        return _Node(rows, centroid, radius, self._ids[rows].min(), children)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKAccumulator
    ) -> int:
        """Update ``top_k`` with each query's best matches, excluding the query's own id.

        Returns the number of inner products computed.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        max_score = (
            norms.max() * np.linalg.norm(self._points, axis=1).max() * (1 + _TOLERANCE)
        )

        def upper_bounds(node: _Node, active: np.ndarray) -> np.ndarray:
            return points[active] @ node.centre + node.radius * norms[active]

        def scan_leaf(leaf: _Node, active: np.ndarray) -> int:
            is_self_match = query_ids[active, None] == self._ids[leaf.rows]
            scores = points[active] @ self._points[leaf.rows].T
            # Doubles multiply far faster than integers, but are exact only below 2**53.
            if max_score >= 2.0**53:
                if (np.abs(scores[~is_self_match]) * (1 + _TOLERANCE) >= 2.0**63).any():
                    raise InvalidArgument("an inner product does not fit 64 bits")
                scores = queries[active] @ self._vectors[leaf.rows].T
            scores = scores.astype(np.int64)
            scores[is_self_match] = NO_SCORE
            top_k.offer(active, self._ids[leaf.rows], scores)
            return scores.size

        # Greedily descend to one leaf per query to get a good initial pruning threshold.
        all_queries = np.arange(len(queries))
        num_products = 0
        first_leaves = np.empty(len(queries), np.int64)
        stack = [(self._root, all_queries)]
        while stack:
            node, active = stack.pop()
            if node.children:
                left, right = node.children
                go_left = upper_bounds(left, active) >= upper_bounds(right, active)
                stack += [(left, active[go_left]), (right, active[~go_left])]
            else:
                num_products += scan_leaf(node, active)
                first_leaves[active] = node.rows[0]

        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                all_queries,
                upper_bounds(self._root, all_queries),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[top_k.within_reach(active, bounds, node.least_id)]
            if not len(active):
                continue
            if not node.children:
                num_products += scan_leaf(
                    node, active[first_leaves[active] != node.rows[0]]
                )
            for child in node.children:
                bounds = upper_bounds(child, active)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
        return num_products
