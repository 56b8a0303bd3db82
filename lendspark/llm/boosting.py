"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lendspark.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 60
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an infinite
    threshold, so all paths have the same depth and traversal is vectorized across samples and trees.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a (samples, features) matrix."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                values, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def train_forest(
    values: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit trees by Newton boosting on log loss. If a class is absent, the model predicts the smoothed positive rate."""
    n_internal = 2**settings.depth - 1
    forest = Forest(
        features=np.zeros((settings.n_trees, n_internal), np.intp),
        thresholds=np.full((settings.n_trees, n_internal), np.inf),
        leaves=np.zeros((settings.n_trees, n_internal + 1)),
        base=math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)),
    )
    if len(set(labels)) < 2:
        return forest
    quantiles = np.quantile(
        values,
        np.arange(1, settings.n_bins) / settings.n_bins,
        axis=0,
        method="midpoint",
    )
    bin_edges = np.pad(quantiles.T, ((0, 0), (0, 1)), constant_values=np.inf)
    bins = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(bin_edges, values.T)
        ]
    )
    rng = np.random.default_rng(settings.seed)
    logits = np.full(len(labels), forest.base)
    rows = np.arange(len(labels))
    for tree in range(settings.n_trees):
        probs = sigmoid(logits)
        gradients, hessians = probs - labels, probs * (1 - probs)
        candidates = rng.choice(
            len(bins), math.ceil(settings.feature_share * len(bins)), replace=False
        )
        node_ids = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            best_idx, split_bins = _find_best_splits(
                bins[candidates], node_ids, n_nodes, gradients, hessians, settings
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features = candidates[best_idx]
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                bin_edges[features, split_bins],
            )
            node_ids = 2 * node_ids + (
                bins[features[node_ids], rows] > split_bins[node_ids]
            )
        leaf_grad, leaf_hess = (
            np.bincount(node_ids, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -settings.learning_rate * leaf_grad / (leaf_hess + settings.l2)
        )
        logits += forest.leaves[tree, node_ids]
    return forest


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left bin for each node in a level. Without positive gain, all bins go left."""
    n_bins = settings.n_bins
    flat_bins = node_ids * n_bins + bins

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for indices in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    split_scores = left_grad**2 / (left_hess + settings.l2) + right_grad**2 / (
        right_hess + settings.l2
    )
    gains = (split_scores - split_scores[..., -1:]).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, n_bins - 1)
