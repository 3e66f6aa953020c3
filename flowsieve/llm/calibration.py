"""Calibrate classifier margins into probabilities using held-out examples."""

from typing import NamedTuple

import numpy as np

# Weight given to the margin in an isotonic probability, to break ties within a step.
_TIE_BREAK = 1e-3
_NEWTON_STEPS = 30
_PENALTY = 0.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


class Isotonic(NamedTuple):
    """Isotonic regression calibrator with linear interpolation between steps."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit by pooling adjacent violators. With no examples, the rate is 0."""
        if not len(labels):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        counts = np.bincount(inverse)
        positives = np.bincount(inverse, labels)
        block_starts = np.arange(len(unique_margins))
        while True:
            rates = np.add.reduceat(positives, block_starts) / np.add.reduceat(
                counts, block_starts
            )
            is_increasing = np.diff(rates, prepend=-1) > 0
            if is_increasing.all():
                block_ends = np.append(block_starts[1:], len(unique_margins)) - 1
                return cls(
                    unique_margins[np.column_stack([block_starts, block_ends]).ravel()],
                    rates.repeat(2),
                )
            block_starts = block_starts[is_increasing]

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each margin."""
        interpolated = np.interp(margins, self.margins, self.rates)
        return (1 - _TIE_BREAK) * interpolated + _TIE_BREAK * sigmoid(margins)


class Logistic(NamedTuple):
    """Logistic regression calibrator over one margin (Platt scaling) or several."""

    intercept: float
    slopes: np.ndarray

    @classmethod
    def fit(cls, labels: np.ndarray, *margins: np.ndarray) -> "Logistic":
        """Fit by Newton's method. A mild L2 penalty keeps the weights finite on separable data."""
        features = np.column_stack([np.ones(len(labels)), *margins])
        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            hessian = (features.T * probs * (1 - probs)) @ features + _PENALTY * np.eye(
                len(weights)
            )
            weights += np.linalg.solve(
                hessian, features.T @ (labels - probs) - _PENALTY * weights
            )
        return cls(weights[0], weights[1:])

    def log_odds(self, *margins: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of the positive class."""
        return self.intercept + sum(
            slope * values for slope, values in zip(self.slopes, margins)
        )
