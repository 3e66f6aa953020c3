"""A slow, recursive reference isolation forest that shares no code with the library."""

import math
from random import Random

import numpy as np
import pandas as pd


def average_path_length(n_samples: int) -> float:
    """Return the expected path length of a point in an isolation tree of `n_samples` points."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + 0.5772156649) - 2 * (n_samples - 1) / n_samples
    )


def compute_reference_scores(
    train_pdf: pd.DataFrame,
    test_pdf: pd.DataFrame,
    rng: Random,
    num_trees: int = 100,
    max_samples: int = 50_000,
) -> np.ndarray:
    """Fit a forest on `train_pdf` and return the raw scores of `test_pdf`."""
    train_points = train_pdf.to_numpy(float)
    test_points = test_pdf.to_numpy(float)
    sample_size = min(max_samples, len(train_points))
    depth_limit = math.ceil(math.log2(max(sample_size, 2)))
    path_lengths = np.zeros(len(test_points))

    def traverse(sample: np.ndarray, test_indices: np.ndarray, depth: int) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        varying_features = np.flatnonzero(low < high).tolist()
        if depth == depth_limit or not varying_features or not len(test_indices):
            path_lengths[test_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        threshold = rng.uniform(low[feature], high[feature])
        sample_left = sample[:, feature] <= threshold
        test_left = test_points[test_indices, feature] <= threshold
        traverse(sample[sample_left], test_indices[test_left], depth + 1)
        traverse(sample[~sample_left], test_indices[~test_left], depth + 1)

    for _ in range(num_trees):
        traverse(
            train_points[rng.sample(range(len(train_points)), sample_size)],
            np.arange(len(test_points)),
            0,
        )
    return -(2 ** (-path_lengths / num_trees / average_path_length(sample_size)))


def rank_correlation(x: pd.Series | np.ndarray, y: pd.Series | np.ndarray) -> float:
    """Return Spearman's rank correlation coefficient."""
    return np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]


def pairwise_auc(positive_scores: pd.Series, negative_scores: pd.Series) -> float:
    """Return the fraction of pairs in which the positive class scores higher; ties count half."""
    return (
        np.sign(
            np.subtract.outer(positive_scores.to_numpy(), negative_scores.to_numpy())
        ).mean()
        + 1
    ) / 2
