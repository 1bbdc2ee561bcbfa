"""A vantage-point tree for batched maximum inner product search (MIPS).

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit
sphere with an extra coordinate, which is zero for queries. A larger inner product then means a
smaller angle, and angles obey the triangle inequality (Yianilos 1993; Neyshabur and Srebro 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128

# Floating-point tolerances, so that exact search never prunes or filters out a tie.
_ANGLE_MARGIN = 1e-6
_COSINE_MARGIN = 1e-12
_DOT_PRODUCTS_PER_BATCH = 1 << 20


class _SplitNode(NamedTuple):
    """Splits points at the median distance from the vantage point. Leaves are row index arrays."""

    vantage: np.ndarray
    median: float
    near: _SplitNode | np.ndarray
    far: _SplitNode | np.ndarray


class VantagePointTree:
    """An index over finite, non-zero vectors of the same dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        # Sort so that row indices break ties in id order and the tree is independent of input order.
        order = np.lexsort((*vectors.T, ids))
        self.ids = ids[order]
        self.vectors = vectors[order]
        scaled = self.vectors / np.abs(self.vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        self.points = np.column_stack((scaled, extra_coord))
        self.root = self._build(
            np.arange(len(ids)), leaf_size, np.random.default_rng(0)
        )

    def _build(
        self, rows: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> _SplitNode | np.ndarray:
        if len(rows) <= leaf_size:
            return rows
        # Sample a few candidates; the one with the highest distance variance gives the best split.
        candidates = self.points[rng.choice(rows, 8)]
        angles = _cosines_to_angles(self.points[rows] @ candidates.T)
        best = angles.var(axis=0).argmax()
        order = np.argsort(angles[:, best], kind="stable")
        mid = len(rows) // 2
        near, far = (
            self._build(part, leaf_size, rng) for part in np.split(rows[order], [mid])
        )
        return _SplitNode(candidates[best], angles[order[mid], best], near, far)


class KnnSearch:
    """Finds each query's top `k` neighbours in a tree, excluding rows with the query's own id.

    A subtree is pruned when its triangle-inequality lower bound exceeds the distance to the query's
    current k-th neighbour divided by `relaxation`. The search is exact when `relaxation` is 1.
    `compared` counts the query-to-row distance computations.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._ids = ids
        self._vectors = vectors
        self._relaxation = relaxation
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
        self._points = np.column_stack((scaled, np.zeros(len(ids))))
        self._rows = np.full((len(ids), k), len(tree.ids))
        self._scores = np.full((len(ids), k), -np.inf)
        self._worst_cosine = np.full(len(ids), -np.inf)
        self.compared = 0

        # Search the leaf containing each query first to get an initial pruning radius.
        all_queries = np.arange(len(ids))
        for first_pass in (True, False):
            initial_state = all_queries, np.zeros(len(ids)), np.ones(len(ids), bool)
            for leaf, queries in self._leaves(tree.root, *initial_state, first_pass):
                self._compare(leaf, queries)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query id, neighbour id, inner product) arrays for all neighbours found."""
        query, rank = np.nonzero(self._rows < len(self._tree.ids))
        return (
            self._ids[query],
            self._tree.ids[self._rows[query, rank]],
            self._scores[query, rank],
        )

    def _leaves(
        self,
        node: _SplitNode | np.ndarray,
        queries: np.ndarray,
        bounds: np.ndarray,
        in_node: np.ndarray,
        first_pass: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf with the queries inside it (first pass) or the other unpruned queries."""
        active = (
            in_node
            if first_pass
            else bounds * self._relaxation <= self._radius(queries)
        )
        queries = queries[active]
        bounds = bounds[active]
        in_node = in_node[active]
        if not isinstance(node, _SplitNode):
            yield node, queries[in_node == first_pass]
        elif len(queries):
            signed_dist = (
                _cosines_to_angles(self._points[queries] @ node.vantage) - node.median
            )
            branches = (node.near, signed_dist, signed_dist < 0), (
                node.far,
                -signed_dist,
                signed_dist >= 0,
            )
            for child, gap, in_child in branches:
                child_bounds = np.maximum(bounds, gap - _ANGLE_MARGIN)
                yield from self._leaves(
                    child, queries, child_bounds, in_node & in_child, first_pass
                )

    def _radius(self, queries: np.ndarray) -> np.ndarray:
        cosines = self._worst_cosine[queries]
        return np.where(np.isinf(cosines), np.inf, _cosines_to_angles(cosines))

    def _compare(self, leaf: np.ndarray, queries: np.ndarray) -> None:
        self.compared += len(leaf) * len(queries)
        cosines = self._points[queries] @ self._tree.points[leaf].T
        query, row = np.nonzero(
            cosines >= self._worst_cosine[queries, None] - _COSINE_MARGIN
        )
        query, row = queries[query], leaf[row]
        not_self = self._ids[query] != self._tree.ids[row]
        if not_self.any():
            self._admit(query[not_self], row[not_self])

    def _admit(self, query: np.ndarray, row: np.ndarray) -> None:
        affected = np.unique(query)
        k = self._rows.shape[1]
        scores = np.concatenate(
            (self._scores[affected].ravel(), self._inner_products(query, row))
        )
        rows = np.concatenate((self._rows[affected].ravel(), row))
        query_idx = np.concatenate((np.repeat(affected, k), query))
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self._scores[affected], self._rows[affected] = scores[top_k], rows[top_k]

        filled_queries = affected[self._rows[affected, -1] < len(self._tree.ids)]
        kth_points = self._tree.points[self._rows[filled_queries, -1]]
        self._worst_cosine[filled_queries] = (
            self._points[filled_queries] * kth_points
        ).sum(axis=1)

    def _inner_products(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Sum the products sequentially, so equal vectors tie exactly wherever they are stored."""
        scores = np.empty(len(row))
        batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // self._vectors.shape[1])
        for start in range(0, len(row), batch_size):
            batch = slice(start, start + batch_size)
            products = self._vectors[query[batch]] * self._tree.vectors[row[batch]]
            scores[batch] = products.cumsum(axis=1)[:, -1]
        return scores


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
