"""An R-tree over count vectors, based on the transformation framework of Zhang et al. (2020).

Shingles are hashed into buckets, and each set is represented as a point whose coordinates are its per-bucket counts.
The overlap of two sets is at most the sum of the element-wise minima of their points. Computing the same sum with the
upper corner of a bounding box gives an upper bound on the overlap with any set in that box.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfrank.llm.jaccard.shingles import Similarity

FANOUT = 8
MIN_GROUPS, MAX_GROUPS = 16, 4096


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one count vector per set. The overlap bound is tight when the bucket count is close to the set size."""
    num_buckets = int(np.clip(sum(map(len, sets)) // len(sets), MIN_GROUPS, MAX_GROUPS))
    points = np.empty((len(sets), num_buckets), np.int32)
    for point, shingles in zip(points, sets):
        point[:] = np.bincount(
            (((shingles >> 32) * num_buckets) >> 32).view(np.int64),
            minlength=num_buckets,
        )
    return points.astype(np.min_scalar_type(points.max()))


class PackedRTree:
    """A packed R-tree in which the children of node `i` start at index `FANOUT * i` of the level below.

    Each node stores its bounding box's upper corner and, in place of the lower corner, the minimum set size, which is
    the only lower bound the search needs.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = _bulk_load_order(points, np.arange(len(points)))
        corners = points[self.order]
        min_sizes = corners.sum(axis=1, dtype=np.int64)
        self.levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            offsets = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, offsets)
            min_sizes = np.minimum.reduceat(min_sizes, offsets)
            self.levels.append((corners, min_sizes))

    def search(
        self, point: np.ndarray, mask: np.ndarray, similarity: Similarity
    ) -> np.ndarray:
        """Return the indices of points in `mask` that may be similar to `point`, by descending overlap bound."""
        size = int(point.sum())
        min_match_size = similarity.smallest_partner(size)
        leaves = np.flatnonzero(mask[self.order])
        for height, (corners, min_sizes) in reversed(list(enumerate(self.levels))):
            if not len(leaves):
                return leaves
            ancestors = leaves // FANOUT**height
            nodes = np.flatnonzero(np.bincount(ancestors))
            overlap_bounds = np.zeros(len(corners), np.int64)
            overlap_bounds[nodes] = np.minimum(corners[nodes], point).sum(
                axis=1, dtype=np.uint32
            )
            leaves = leaves[
                similarity.reached(
                    overlap_bounds, size, np.maximum(min_sizes, min_match_size)
                )[ancestors]
            ]
        return self.order[leaves[np.argsort(-overlap_bounds[leaves], kind="stable")]]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order `indices` for top-down bulk loading, recursively splitting the widest dimension at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    widest_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_dim], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
