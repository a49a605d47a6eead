"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior probability of the positive class, which is the prediction when there is no training data.
_PRIOR = 0.9


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``min_gain`` and ``shrinkage`` (L2 regularization) limit overfitting to label noise.

    Each tree level samples ``features_per_level`` candidate features so that a few features cannot dominate the model.
    """

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    shrinkage: float = 1.0
    min_gain: float = 2.0
    min_leaf_rows: int = 3
    features_per_level: int = 8


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, where node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return logistic(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> Forest:
    """Fit trees on quantile-binned features, minimizing logistic loss with Newton boosting."""
    positive_rate = (labels.sum() + _PRIOR) / (len(labels) + 1)
    n_trees = config.trees if len(labels) else 0
    n_internal_nodes = 2**config.depth - 1
    forest = Forest(
        bias=float(np.log(positive_rate / (1 - positive_rate))),
        features=np.zeros((n_trees, n_internal_nodes), np.intp),
        thresholds=np.full((n_trees, n_internal_nodes), np.inf),
        leaves=np.zeros((n_trees, n_internal_nodes + 1)),
    )
    if not n_trees:
        return forest

    edges = np.stack([_compute_bin_edges(values, config.bins) for values in samples.T])
    binned = np.stack(
        [np.searchsorted(*feature) for feature in zip(edges, samples.T)]
    ).astype(np.uint16)
    log_odds = np.full(len(labels), forest.bias)
    sample_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        predictions = logistic(log_odds)
        residuals, hessians = labels - predictions, predictions * (1 - predictions)
        nodes = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            candidates = rng.permutation(len(binned))[: config.features_per_level]
            selected, split_bins = _find_best_splits(
                binned[candidates], nodes, 2**level, residuals, hessians, config
            )
            features = candidates[selected]
            node_ids = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, node_ids], forest.thresholds[tree, node_ids] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, x, n_internal_nodes + 1) for x in (residuals, hessians)
        )
        forest.leaves[tree] = (
            config.learning_rate * residual_sums / (hessian_sums + config.shrinkage)
        )
        log_odds += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, each midway between a quantile and the next larger value. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    indices = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="inverted_cdf"),
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin assigned to the left child for each node in a level."""
    n_bins = config.bins
    node_offsets = nodes * config.bins
    histograms = np.empty((3, n_nodes, len(binned), n_bins))
    for feature, sample_bins in enumerate(binned):
        flat_bins = node_offsets + sample_bins
        for stat, weights in enumerate((residuals, hessians, None)):
            histograms[stat, :, feature] = np.bincount(
                flat_bins, weights, n_nodes * n_bins
            ).reshape(n_nodes, n_bins)

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.shrinkage)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid, score_leaf(left) + score_leaf(right) - score_leaf(parent), 0
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(
        gains.max(axis=1) > config.min_gain, split_bins, n_bins - 1
    )
