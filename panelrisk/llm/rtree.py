"""An R-tree over the count vectors of one block of sets (based on Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of group counts. The intersection size of
two sets is at most the sum of their element-wise minima, so a bounding box's upper corner gives an upper bound for
every set in the box.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

GROUPS = 256
_FANOUT = 4
_LEAF_SIZE = 24


def count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of group counts for each set of token hashes."""
    vectors = np.zeros((len(token_sets), GROUPS), np.int32)
    for vector, tokens in zip(vectors, token_sets):
        vector[:] = np.bincount(tokens % GROUPS, minlength=GROUPS)
    return vectors


def meets_threshold(
    overlap: np.ndarray | int, union: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return overlap * threshold.denominator >= union * threshold.numerator


@dataclass(frozen=True)
class _BoundingBox:
    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest: int
    largest: int
    children: list[_BoundingBox]


class CountTree:
    """An R-tree bulk-loaded top-down from one or more count vectors."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = points
        self._sizes = points.sum(axis=1)
        self._root = self._box(np.arange(len(points)))

    def _box(self, members: np.ndarray) -> _BoundingBox:
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > _LEAF_SIZE:
            # Sets of different sizes spread along the diagonal, so split by size; otherwise use the highest-variance group.
            split_key = (
                sizes
                if sizes.max() > 1.1 * sizes.min()
                else points[:, points.var(axis=0).argmax()]
            )
            children = [
                self._box(part)
                for part in np.array_split(members[np.argsort(split_key)], _FANOUT)
            ]
        return _BoundingBox(
            members,
            points.min(axis=0),
            points.max(axis=0),
            sizes.min(),
            sizes.max(),
            children,
        )

    def candidates(
        self,
        probes: np.ndarray,
        threshold: Fraction,
        should_compare: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the probes whose Jaccard similarity to it may meet the threshold.

        ``should_compare(member, probe_indices)`` returns a mask of pairs to check, and may depend on earlier results.
        """
        sizes = probes.sum(axis=1)
        stack = [(self._root, np.arange(len(probes)))]
        while stack:
            box, active = stack.pop()
            points = probes[active]
            overlap = np.minimum(np.minimum(points, box.high).sum(axis=1), box.largest)
            union = np.maximum(
                np.maximum(points, box.low).sum(axis=1),
                sizes[active] + box.smallest - overlap,
            )
            active = active[meets_threshold(overlap, union, threshold)]
            if not len(active):
                continue
            stack += [(child, active) for child in box.children]
            for member in () if box.children else box.members:
                eligible = active[should_compare(member, active)]
                overlap = np.minimum(probes[eligible], self._points[member]).sum(axis=1)
                yield member, eligible[
                    meets_threshold(
                        overlap,
                        sizes[eligible] + self._sizes[member] - overlap,
                        threshold,
                    )
                ]
