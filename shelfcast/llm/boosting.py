"""Histogram-based gradient-boosted trees for binary classification, with isotonic score calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute each bin's upper edge: midway between a quantile and the next value, or infinity for unused bins."""
    edges = np.full(n_bins, np.inf)
    unique_values = np.unique(values)
    lower_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > n_bins:
        quantiles = np.quantile(
            values, np.arange(n_bins - 1) / (n_bins - 1), method="lower"
        )
        lower_indices = np.intersect1d(
            lower_indices, np.searchsorted(unique_values, quantiles)
        )
    edges[: len(lower_indices)] = (
        unique_values[lower_indices] + unique_values[lower_indices + 1]
    ) / 2
    return edges


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, stored as arrays with one row per tree.

    The children of node ``i`` are ``2i + 1`` and ``2i + 2``. A sample goes right if its feature value exceeds
    the threshold, which is infinite for nodes that do not split.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 4,
        rate: float = 0.15,
        n_bins: int = 64,
    ) -> TreeEnsemble:
        """Minimise the logistic loss with Newton boosting. With no training samples, every margin is zero."""
        n_features = samples.shape[1]
        edges = np.stack([_compute_bin_edges(column, n_bins) for column in samples.T])
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        flat_bins = binned + np.arange(n_features) * n_bins
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        splits = np.zeros((trees, 2**depth - 1), int)
        leaves = np.zeros((trees, 2**depth))
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), int)
            for level in range(depth):
                best_splits = _find_best_splits(
                    flat_bins,
                    nodes,
                    residuals,
                    hessians,
                    (2**level, n_features, n_bins),
                )
                splits[tree, 2**level - 1 : 2 ** (level + 1) - 1] = best_splits
                nodes = 2 * nodes + (
                    flat_bins[np.arange(len(labels)), best_splits[nodes] // n_bins]
                    > best_splits[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            leaves[tree] = rate * residual_sums / (hessian_sums + 1)
            margins += leaves[tree, nodes]
        return cls(splits // n_bins, edges.ravel()[splits], leaves, bias)

    @classmethod
    def average(cls, ensembles: Sequence[TreeEnsemble]) -> TreeEnsemble:
        """Merge ``ensembles`` into one that predicts their mean margin. All must have the same depth."""
        return cls(
            np.concatenate([ensemble.features for ensemble in ensembles]),
            np.concatenate([ensemble.thresholds for ensemble in ensembles]),
            np.concatenate([ensemble.leaves for ensemble in ensembles])
            / len(ensembles),
            sum(ensemble.bias for ensemble in ensembles) / len(ensembles),
        )

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1. Traversal is vectorised over samples and trees, one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), int)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.bias + self.leaves[tree_indices, nodes - n_internal_nodes].sum(
            axis=1
        )


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Return each node's highest-gain split as the flat (feature, bin) index to split after. Ties go to the first."""
    n_nodes, n_features, n_bins = shape
    histogram_indices = (nodes[:, None] * (n_features * n_bins) + flat_bins).ravel()
    left_residual, left_hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(weights, n_features),
            n_nodes * n_features * n_bins,
        )
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = left_residual**2 / (left_hessian + 1) + (
        total_residual - left_residual
    ) ** 2 / (total_hessian - left_hessian + 1)
    gains = (gains - total_residual**2 / (total_hessian + 1)).reshape(n_nodes, -1)
    return np.where(gains.max(axis=1) > 1e-6, gains.argmax(axis=1), n_bins - 1)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise-linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit by least squares using pool adjacent violators (PAVA). With no samples, every probability is 0.5."""
        if not len(margins):
            return cls(np.zeros(1), np.full(1, 0.5))
        unique_margins, group_ids, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            unique_margins, np.bincount(group_ids, labels), counts
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((low, high, positives, count))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
