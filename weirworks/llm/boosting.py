"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is a complete binary tree in level order, so the children of node n are 2n + 1 and 2n + 2 and a whole batch
traverses all trees in a few vectorized operations. A node without a split routes every row to its left child.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_BINS = 64
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one array row per tree: split features and thresholds, and leaf values in log-odds."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of a feature matrix."""
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)

    def log_odds_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build the Spark SQL equivalent of `log_odds`, given one expression per feature."""
        num_internal_nodes = self.features.shape[1]

        def node_to_sql(tree: int, node: int) -> str:
            if node >= num_internal_nodes:
                return f"{float(self.leaves[tree, node - num_internal_nodes])}D"
            threshold = float(self.thresholds[tree, node])
            left = node_to_sql(tree, 2 * node + 1)
            if threshold == np.inf:
                return left
            return f"if({feature_exprs[self.features[tree, node]]} > {threshold}D, {node_to_sql(tree, 2 * node + 2)}, {left})"

        trees_sql = ", ".join(node_to_sql(tree, 0) for tree in range(len(self.leaves)))
        return f"aggregate(array({trees_sql}), {self.prior}D, (total, leaf) -> total + leaf)"


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees to labels in [0, 1] using Newton steps on the logistic loss. With no data, the model predicts 0.5."""
    bin_edges = [_bin_edges(values) for values in samples.T]
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, np.intp),
        np.full(split_shape, np.inf),
        np.zeros((trees, 2**depth)),
    )

    log_odds = np.full(len(labels), prior)
    for tree in range(trees):
        probabilities = logistic(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_offsets = np.zeros(len(labels), np.intp)
        for level_size in 2 ** np.arange(depth):
            gains = np.stack(
                [
                    _split_gains(
                        node_offsets * NUM_BINS + bins, residuals, hessians, level_size
                    )
                    for bins in binned
                ],
                axis=1,
            )
            for node_offset, node_gains in enumerate(gains):
                feature, split_bin = np.unravel_index(
                    node_gains.argmax(), node_gains.shape
                )
                if node_gains[feature, split_bin] > MIN_SPLIT_GAIN:
                    model.features[tree, level_size - 1 + node_offset] = feature
                    model.thresholds[tree, level_size - 1 + node_offset] = bin_edges[
                        feature
                    ][split_bin]
            nodes = level_size - 1 + node_offsets
            values = samples[np.arange(len(samples)), model.features[tree, nodes]]
            node_offsets = 2 * node_offsets + (values > model.thresholds[tree, nodes])
        newton_steps = np.bincount(node_offsets, residuals, 2**depth) / (
            np.bincount(node_offsets, hessians, 2**depth) + L2_REGULARIZATION
        )
        model.leaves[tree] = learning_rate * newton_steps
        log_odds += model.leaves[tree, node_offsets]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return fewer than NUM_BINS midpoints between adjacent values, half chosen by quantile and half evenly spaced.

    The evenly spaced edges cover wide gaps between clusters of values, which quantiles would miss.
    """
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < NUM_BINS:
        return midpoints
    fractions = np.linspace(0, 1, NUM_BINS // 2 + 1)[1:-1]
    candidates = np.concatenate(
        [
            np.quantile(values, fractions),
            distinct[0] + fractions * (distinct[-1] - distinct[0]),
        ]
    )
    return np.unique(
        midpoints[
            np.minimum(np.searchsorted(distinct, candidates, "right"), len(midpoints))
            - 1
        ]
    )


def _split_gains(
    histogram_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    level_size: int,
) -> np.ndarray:
    """Compute the gain (loss reduction) from splitting after each bin of one feature, for each node in a level."""
    cum_residual, cum_hessian = (
        np.bincount(histogram_indices, weights, level_size * NUM_BINS)
        .reshape(level_size, NUM_BINS)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    total_residual = cum_residual[:, -1:]
    total_hessian = cum_hessian[:, -1:]
    left_score = cum_residual**2 / (cum_hessian + L2_REGULARIZATION)
    right_score = (total_residual - cum_residual) ** 2 / (
        total_hessian - cum_hessian + L2_REGULARIZATION
    )
    return left_score + right_score - left_score[:, -1:]
