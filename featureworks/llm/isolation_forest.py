"""Isolation forests (Liu, Ting and Zhou, 2008).

Outliers take fewer random splits to isolate than inliers, so a short average path length across
random trees indicates an anomaly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees in arrays indexed by (tree, node). Node n has children 2n and 2n + 1.

    A node that does not split has an infinite threshold in ``cuts``, so all its rows go left.
    ``paths`` holds each leaf's path length, normalized by the expected length for the sample size.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def grow(
        cls, rows: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random sample of up to ``tree_rows`` rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(rows))
        max_depth = math.ceil(math.log2(max(sample_size, 1)))
        shape = (trees, 1 << max_depth)
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape))
        for features, thresholds, path_lengths in (
            zip(*forest) if sample_size > 1 else ()
        ):
            stack = [(1, 0, rng.choice(rows, sample_size, replace=False))]
            while stack:
                node, depth, node_rows = stack.pop()
                splittable_features = np.flatnonzero(
                    (node_rows != node_rows[:1]).any(axis=0)
                )
                if depth == max_depth or not len(splittable_features):
                    leaf_index = (node << max_depth - depth) - (1 << max_depth)
                    path_lengths[leaf_index] = (
                        depth + average_path_length(len(node_rows))
                    ) / average_path_length(sample_size)
                    continue
                features[node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                values = node_rows[:, features[node]]
                thresholds[node] = rng.uniform(values.min(), values.max())
                stack.append(
                    (2 * node, depth + 1, node_rows[values <= thresholds[node]])
                )
                stack.append(
                    (2 * node + 1, depth + 1, node_rows[values > thresholds[node]])
                )
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Average paths score 0.5 and shorter ones higher."""
        num_leaves = self.paths.shape[1]
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total_path_length = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(*self):
            node = np.ones(len(rows), np.int64)
            for _ in range(1, num_leaves.bit_length()):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node - num_leaves]
        return 2 ** (-total_path_length / len(self.paths))


def average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
