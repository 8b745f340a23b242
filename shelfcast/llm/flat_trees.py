"""Histogram gradient boosting with logistic loss, with all trees flattened into three arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 64
    l2: float = 1.0
    min_child_weight: float = 0.25


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per row, in heap order: node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold, so all samples take the same number of steps and traversal is branchless.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> FlatTrees:
    """Fit trees to labels in [0, 1] by Newton boosting. With no samples, the model predicts 0.5."""
    n_trees = settings.n_trees if len(samples) else 0
    n_internal = 2**settings.depth - 1
    model = FlatTrees(
        features=np.zeros((n_trees, n_internal), np.intp),
        thresholds=np.full((n_trees, n_internal), np.inf),
        leaves=np.zeros((n_trees, n_internal + 1)),
        prior=float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
    )
    if not n_trees:
        return model
    edges = np.array([_bin_edges(column, settings.n_bins) for column in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margin = np.full(len(samples), model.prior)
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        predicted = _sigmoid(margin)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(len(samples), np.intp)
        for level in range(settings.depth):
            feature, split_bin = _best_splits(
                bins, node, 2**level, gradient, hessian, settings
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice] = feature
            model.thresholds[tree, level_slice] = edges[feature, split_bin]
            node = 2 * node + (bins[sample_indices, feature[node]] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, values, n_internal + 1) for values in (gradient, hessian)
        )
        model.leaves[tree] = (
            settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        )
        margin += model.leaves[tree, node]
    return model


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway from each quantile to the next value, padded with infinity."""
    values = np.unique(column)
    if len(values) > n_bins:
        quantiles = np.unique(
            np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        )
    else:
        quantiles = values[:-1]
    next_values = np.append(values, np.inf)[
        np.searchsorted(values, quantiles, side="right")
    ]
    return np.append(
        (quantiles + next_values) / 2, np.full(n_bins - len(quantiles), np.inf)
    )


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features = bins.shape[1]
    n_bins = settings.n_bins
    hist_indices = (
        (node[:, None] * n_features + np.arange(n_features)) * n_bins + bins
    ).ravel()

    def compute_split_sums(
        values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        histogram = np.bincount(
            hist_indices, np.repeat(values, n_features), n_nodes * n_features * n_bins
        )
        left = histogram.reshape(n_nodes, n_features, n_bins).cumsum(axis=2)
        return left, left[..., -1:] - left, left[..., -1:]

    hess_sums = compute_split_sums(hessian)
    left, right, parent = (
        g**2 / (h + settings.l2)
        for g, h in zip(compute_split_sums(gradient), hess_sums)
    )
    is_valid = np.minimum(hess_sums[0], hess_sums[1]) >= settings.min_child_weight
    gains = np.where(is_valid, left + right - parent, 0).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, n_bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
