"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001).

The trees are oblivious: all nodes on a level split on the same feature and threshold. A row's leaf
index is the bitmask of its split results, so training and scoring take only a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 32

# L2 regularization strength for leaf values.
_RIDGE = 1.0


class BoostedTrees(NamedTuple):
    """A tree ensemble with a split feature and threshold per level and log-odds per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float,
    ) -> BoostedTrees:
        """Fit the ensemble with Newton steps on the logistic loss, adding one tree per step."""
        edges = np.array([_bin_edges(values) for values in rows.T])
        bins = np.array(
            [
                thresholds.searchsorted(values)
                for thresholds, values in zip(edges, rows.T)
            ]
        )
        shape = (num_trees, depth)
        model = cls(
            np.zeros(shape, np.int64),
            np.zeros(shape),
            np.zeros((num_trees, 1 << depth)),
        )
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*model):
            probs = _logistic(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_idx = np.zeros(len(rows), np.int64)
            for level in range(depth):
                hist_indices, hist_size = leaf_idx * _BINS + bins, _BINS << level
                resid_sum, hess_sum = (
                    np.array(
                        [
                            np.bincount(indices, values, hist_size)
                            for indices in hist_indices
                        ]
                    )
                    .reshape(len(bins), -1, _BINS)
                    .cumsum(axis=2)
                    for values in (residuals, hessians)
                )
                right_gains = (resid_sum[..., -1:] - resid_sum) ** 2 / (
                    hess_sum[..., -1:] - hess_sum + _RIDGE
                )
                gains = (resid_sum**2 / (hess_sum + _RIDGE) + right_gains).sum(
                    axis=1
                )[:, :-1]
                best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
                features[level], thresholds[level] = (
                    best_feature,
                    edges[best_feature, best_bin],
                )
                leaf_idx |= (bins[best_feature] > best_bin) << level
            resid_sum, hess_sum = (
                np.bincount(leaf_idx, v, len(leaves)) for v in (residuals, hessians)
            )
            leaves[:] = learning_rate * resid_sum / (hess_sum + _RIDGE)
            margins += leaves[leaf_idx]
        return model

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        bits = 1 << np.arange(self.features.shape[1])
        tree_scores = (
            leaves[(rows[:, features] > thresholds) @ bits]
            for features, thresholds, leaves in zip(*self)
        )
        return _logistic(sum(tree_scores))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges between distinct values, or between quantiles if cardinality is high."""
    distinct = np.unique(values)
    if len(distinct) > _BINS:
        distinct = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS), method="lower")
        )
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    return np.pad(midpoints, (0, _BINS - 1 - len(midpoints)), constant_values=np.inf)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
