"""Gradient-boosted trees for binary classification, fitted on a bounded dense feature matrix.

The trees take Newton steps on the logistic loss and use histogram-based splits, as in Chen and
Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016). Training is deterministic given the
same rows in the same order.
"""

from typing import NamedTuple

import numpy as np

from flowsieve.llm.calibration import sigmoid

TREES = 40
DEPTH = 3
BINS = 32
LEARNING_RATE = 0.25
LEAF_PENALTY = 1.0
MIN_GAIN = 1.0

# Fraction of features sampled per tree, so that the model does not rely on a single feature.
FEATURE_FRACTION = 0.6

# Number of cross-validation folds. NO_FOLD examples are used for training but never held out.
FOLDS = 4
NO_FOLD = -1


class BoostedTrees(NamedTuple):
    """Complete trees of `DEPTH` levels. The root is node 1; node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit the trees. With an empty training set, every predicted margin is 0."""
        bin_edges = np.stack([_cuts(values) for values in samples.T])
        bins = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
        model = cls(
            *(np.zeros((TREES, 2**DEPTH), dtype) for dtype in (int, float, float))
        )
        margins = np.zeros(len(samples))
        rng = np.random.default_rng(0)
        for features, thresholds, leaves in zip(*model):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            sampled_features = rng.permutation(len(bin_edges))[
                : int(np.ceil(FEATURE_FRACTION * len(bin_edges)))
            ]
            node_ids = np.ones(len(samples), int)
            for width in 2 ** np.arange(DEPTH):
                best_feature, best_bin = _find_best_splits(
                    bins[sampled_features], node_ids - width, width, residuals, hessians
                )
                features[width : 2 * width] = sampled_features[best_feature]
                thresholds[width : 2 * width] = bin_edges[
                    sampled_features[best_feature], best_bin
                ]
                node_ids = _descend(samples, node_ids, features, thresholds)
            node_ids -= 2**DEPTH
            hessian_sums = np.bincount(node_ids, hessians, 2**DEPTH) + LEAF_PENALTY
            leaves[:] = (
                LEARNING_RATE
                * np.bincount(node_ids, residuals, 2**DEPTH)
                / hessian_sums
            )
            margins += leaves[node_ids]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated log odds of the positive class for each sample."""
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(*self):
            node_ids = np.ones(len(samples), int)
            for _ in range(DEPTH):
                node_ids = _descend(samples, node_ids, features, thresholds)
            margins += leaves[node_ids - 2**DEPTH]
        return margins


def predict_out_of_fold_margins(
    samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each fold's margins with a model trained without it, omitting `NO_FOLD` samples."""
    margins = np.zeros(len(samples))
    for fold in range(FOLDS):
        held_out = folds == fold
        margins[held_out] = BoostedTrees.fit(
            samples[~held_out], labels[~held_out]
        ).margins(samples[held_out])
    return margins[folds != NO_FOLD]


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return thresholds midway between distinct values. The last is infinite, meaning no split."""
    unique_values = np.unique(values).astype(float)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) >= BINS:
        evenly_spaced = np.linspace(0, len(midpoints) - 1, BINS * 3 // 4).astype(int)
        widest_gaps = np.argsort(np.diff(unique_values), kind="stable")[
            len(evenly_spaced) - BINS + 1 :
        ]
        midpoints = midpoints[np.union1d(evenly_spaced, widest_gaps)]
    return np.pad(midpoints, (0, BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the largest loss reduction for each node in a level."""
    histogram_indices = bins + node_ids * BINS

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * BINS).reshape(num_nodes, BINS)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histogram(residuals)
    left_hessian = build_cumulative_histogram(hessians)
    scores = left_residual**2 / (left_hessian + LEAF_PENALTY)
    scores += (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + LEAF_PENALTY
    )
    scores[..., -1] += MIN_GAIN
    return np.divmod(scores.reshape(num_nodes, -1).argmax(axis=1), BINS)


def _descend(
    samples: np.ndarray,
    node_ids: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * node_ids + (
        samples[np.arange(len(samples)), features[node_ids]] > thresholds[node_ids]
    )
