"""Calibrate raw classifier scores into probabilities."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_L2_PENALTY = 1e-3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PlattScaler:
    """Platt scaling: logistic regression on a few features. The first weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit with damped Newton steps. Label smoothing ensures that separable data has a finite optimum."""
        num_positives = labels.sum()
        num_negatives = (~labels).sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        design_matrix = np.column_stack([np.ones(len(features)), features])

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + _L2_PENALTY * weights @ weights / 2
            )

        weights = np.zeros(design_matrix.shape[1])
        while True:
            predicted = cls(weights).probability(features)
            hessian = (
                design_matrix.T * predicted * (1 - predicted)
            ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (predicted - targets) + _L2_PENALTY * weights
            )
            while (improvement := loss(weights) - loss(weights - step)) < 0:
                step /= 2
            if not improvement > _TOLERANCE:
                return cls(weights)
            weights = weights - step

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each row of ``features``."""
        return np.exp(-np.logaddexp(0, -self.weights[0] - features @ self.weights[1:]))
