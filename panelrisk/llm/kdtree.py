"""A kd-tree for incremental nearest-neighbour search (Hjaltason and Samet, 1999) and spatial partitioning."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _Node:
    """A tree node with bounding box ``low`` to ``high``. The left child holds points up to ``cut`` on ``axis``."""

    number: int
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    cut: float = 0.0
    children: tuple[_Node, ...] = ()


class KdTree:
    """Split a non-empty point set at the median of the highest-variance axis, into leaves of at most ``leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._points, self._leaf_size = points, leaf_size
        self._root = self._node(1, np.arange(len(points)))

    def _node(self, node_id: int, indices: np.ndarray) -> _Node:
        points = self._points[indices]
        low, high = points.min(axis=0), points.max(axis=0)
        if len(indices) <= self._leaf_size:
            return _Node(node_id, indices, low, high)
        axis = int(points.var(axis=0).argmax())
        left, right = np.array_split(
            indices[np.argsort(points[:, axis], kind="stable")], 2
        )
        children = self._node(2 * node_id, left), self._node(2 * node_id + 1, right)
        return _Node(
            node_id,
            indices[:0],
            low,
            high,
            axis,
            self._points[left[-1], axis],
            children,
        )

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and squared distances, nearest first, visiting leaves lazily."""
        heap = [(0.0, self._root.number, self._root)]
        candidates = np.empty(0, np.intp)
        distances = np.empty(0)
        while heap:
            node = heapq.heappop(heap)[2]
            for child in node.children:
                box_delta = query - np.minimum(np.maximum(query, child.low), child.high)
                heapq.heappush(heap, (box_delta @ box_delta, child.number, child))
            if node.children:
                continue
            deltas = self._points[node.members] - query
            candidates = np.concatenate([candidates, node.members])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            # The distance to an unvisited bounding box is a lower bound for every point inside it.
            is_ready = distances <= (heap[0][0] if heap else np.inf)
            if is_ready.any():
                ready_indices = np.flatnonzero(is_ready)
                ready_indices = ready_indices[np.argsort(distances[ready_indices])]
                for start in range(0, len(ready_indices), self._leaf_size):
                    batch = ready_indices[start : start + self._leaf_size]
                    yield candidates[batch], distances[batch]
                candidates = candidates[~is_ready]
                distances = distances[~is_ready]

    def cells(
        self, queries: np.ndarray, squared_radii: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's id with the indices of the queries that fall in its cell.

        If ``squared_radii`` is given (one per query), also include queries within that squared distance of the cell.
        """
        squared_radii = (
            np.full(len(queries), -1.0) if squared_radii is None else squared_radii
        )
        stack = [(self._root, np.arange(len(queries)), np.zeros(queries.shape))]
        while stack:
            node, query_indices, axis_distances = stack.pop()
            if not node.children:
                yield node.number, query_indices
            split_offsets = queries[query_indices, node.axis] - node.cut
            for child, is_inside in zip(
                node.children, (split_offsets <= 0, ~(split_offsets <= 0))
            ):
                child_distances = axis_distances.copy()
                child_distances[~is_inside, node.axis] = split_offsets[~is_inside] ** 2
                in_range = is_inside | (
                    child_distances.sum(axis=1) <= squared_radii[query_indices]
                )
                if in_range.any():
                    stack.append(
                        (child, query_indices[in_range], child_distances[in_range])
                    )
