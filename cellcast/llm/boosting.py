"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is a perfect binary tree, with node i's children at 2i + 1 and 2i + 2. This lets a batch
of rows traverse all trees at once, with one vectorized lookup per level.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ROWS_PER_BATCH = 4096


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class FlatForest(NamedTuple):
    """Fitted trees, one per row of each array. A value above a node's threshold goes right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of the feature matrix."""
        margins = np.full(len(X), self.bias)
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        for start in range(0, len(X), _ROWS_PER_BATCH):
            batch = X[start : start + _ROWS_PER_BATCH]
            nodes = np.zeros((len(batch), len(tree_ids)), np.intp)
            for _ in range(num_splits.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
            margins[start : start + len(batch)] += self.leaves[
                tree_ids, nodes - num_splits
            ].sum(1)
        return margins


@dataclass(frozen=True)
class HistogramBoosting:
    """Newton boosting with logistic loss, using quantile bins for split finding.

    `prior` smooths the base rate as one pseudo-observation, so it is the predicted probability
    when the training set is empty.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_weight: float = 2.0
    l2: float = 5.0
    prior: float = 0.5

    def fit(self, X: np.ndarray, labels: np.ndarray) -> FlatForest:
        """Fit the trees on a matrix of finite features and 0/1 labels."""
        base_rate = (labels.sum() + self.prior) / (len(labels) + 1)
        shape = (self.trees if len(labels) else 0, 2**self.depth - 1)
        forest = FlatForest(
            bias=float(np.log(base_rate / (1 - base_rate))),
            features=np.zeros(shape, np.intp),
            thresholds=np.zeros(shape),
            leaves=np.zeros((shape[0], shape[1] + 1)),
        )
        if not len(labels):
            return forest
        edges = np.array([self._bin_edges(column) for column in X.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, X.T, strict=True)]
        )
        margins = np.full(len(labels), forest.bias)
        for tree in range(self.trees):
            probabilities = sigmoid(margins)
            gradient, hessian = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(labels), np.intp)
            for level in range(self.depth):
                features, splits = self._best_splits(
                    binned, nodes, 2**level, gradient, hessian
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                forest.features[tree, level_slice] = features
                forest.thresholds[tree, level_slice] = edges[features, splits]
                nodes = 2 * nodes + (
                    binned[features[nodes], np.arange(len(nodes))] > splits[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, v, 2**self.depth) for v in (gradient, hessian)
            )
            forest.leaves[tree] = -self.learning_rate * grad_sum / (hess_sum + self.l2)
            margins += forest.leaves[tree, nodes]
        return forest

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper bin edges, midway between adjacent values. The last edge is infinite."""
        values = np.unique(column)
        edges = np.append((values[:-1] + values[1:]) / 2, np.inf)
        if len(values) > self.bins:
            quantiles = np.quantile(
                column, np.linspace(0, 1, self.bins), method="lower"
            )
            edges = np.unique(edges[np.searchsorted(values, quantiles)])
        return np.pad(edges, (0, self.bins - len(edges)), mode="edge")

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        node_count: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split feature and the last bin assigned to its left child.

        If no split has a positive gain, all rows go left.
        """
        histograms = np.empty((2, node_count, len(binned), self.bins))
        node_offsets = nodes * self.bins
        for feature, column in enumerate(binned):
            bin_indices = node_offsets + column
            for histogram, values in zip(histograms, (gradient, hessian), strict=True):
                sums = np.bincount(bin_indices, values, node_count * self.bins)
                histogram[:, feature] = sums.reshape(node_count, self.bins)
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left

        def score(stats: np.ndarray) -> np.ndarray:
            return stats[0] ** 2 / (stats[1] + self.l2)

        is_valid = np.minimum(left[1], right[1]) >= self.min_leaf_weight
        gains = ((score(left) + score(right) - score(parent)) * is_valid).reshape(
            node_count, -1
        )
        features, splits = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 0, splits, self.bins - 1)
