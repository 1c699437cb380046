"""An R-tree over count vectors for set similarity joins (based on Zhang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
intersection size of two sets is at most the sum of their element-wise minima. The upper corners of
two bounding boxes bound that sum for all sets inside them, so whole boxes can be pruned at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 8

# Maximum number of box pairs expanded per step, to bound memory usage.
_PAIRS_PER_STEP = 512


class BoundingBoxes(NamedTuple):
    """One tree level: each box's upper corner and its minimum and maximum set size."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def enclosing(self) -> BoundingBoxes:
        """Build the parent level, with one bounding box per ``FAN_OUT`` consecutive boxes."""
        group_starts = np.arange(0, len(self.corners), FAN_OUT)
        reducers = (np.maximum, np.minimum, np.maximum)
        return BoundingBoxes(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """An R-tree bulk-loaded top-down from one or more ``points``. Level 0 holds the points."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self._order = _bulk_load_order(
            np.column_stack([points, sizes]), np.arange(len(points))
        )
        self._levels = [
            BoundingBoxes(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[-1].corners) > FAN_OUT:
            self._levels.append(self._levels[-1].enclosing())

    def pairs(
        self, other: CountTree, threshold_percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs whose Jaccard similarity may reach ``threshold_percent``.

        A self-join yields each pair once and never pairs a point with itself.
        """
        root = np.zeros(1, np.int64)
        stack = [(max(len(self._levels), len(other._levels)) - 1, root, root)]
        child_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        while stack:
            level, *parents = stack.pop()
            left_boxes = self._level(level)
            right_boxes = other._level(level)
            left, right = (
                (parent[:, None] * FAN_OUT + offsets).ravel()
                for parent, offsets in zip(parents, child_offsets)
            )
            is_valid = (left < len(left_boxes.corners)) & (
                right < len(right_boxes.corners)
            )
            if other is self:
                is_valid &= left <= right if level else left < right
            left, right = left[is_valid], right[is_valid]
            max_overlap = np.minimum(
                left_boxes.corners[left], right_boxes.corners[right]
            ).sum(axis=1)
            max_overlap = np.minimum(
                max_overlap,
                np.minimum(left_boxes.largest[left], right_boxes.largest[right]),
            )
            is_candidate = meets_jaccard_threshold(
                max_overlap,
                left_boxes.smallest[left] + right_boxes.smallest[right],
                threshold_percent,
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if level == 0:
                yield self._order[left], other._order[right]
                continue
            for start in range(0, len(left), _PAIRS_PER_STEP):
                batch = slice(start, start + _PAIRS_PER_STEP)
                stack.append((level - 1, left[batch], right[batch]))

    def _level(self, level: int) -> BoundingBoxes:
        """Return the boxes at ``level``, or a single root box if it is above the top level."""
        return (
            self._levels[level]
            if level < len(self._levels)
            else self._levels[-1].enclosing()
        )


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Check Jaccard similarity against the threshold, given each pair's overlap and summed sizes."""
    return 100 * overlap >= threshold_percent * (size_sums - overlap)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by recursively splitting the widest dimension at node boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    subset = points[indices]
    indices = indices[subset[:, np.ptp(subset, axis=0).argmax()].argsort(kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
