"""Logistic regression on a small feature set, fitted to counts aggregated in Spark."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 50
_STEP_LENGTHS = 0.5 ** np.arange(20)


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model with an intercept and one weight per feature.

    Fitting applies an L2 penalty centred on the current coefficients, so they act as a prior.
    """

    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (
            value * weight for value, weight in zip(features, self.weights, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def fitted_to_rows(
        self, df: DataFrame, features: Sequence[Column], label: Column
    ) -> "Logistic":
        """Fit a new model to all rows, grouped by their features rounded to one decimal place.

        The data collected to the driver is bounded by the feature ranges, not the row count.
        """
        bin_cols = [
            F.round(value, 1).alias(f"feature_{i}") for i, value in enumerate(features)
        ]
        bin_counts = (
            df.groupBy(*bin_cols).agg(F.count_if(label), F.count("*")).collect()
        )
        table = np.array(sorted(bin_counts), float).reshape(-1, len(features) + 2)
        return self.fitted_to_counts(table[:, :-2], table[:, -2], table[:, -1])

    def fitted_to_counts(
        self,
        features: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        penalty: float = 0.3,
    ) -> "Logistic":
        """Fit a new model to the positive and total sample counts of each feature row."""
        design_matrix = np.column_stack([np.ones(len(features)), features])
        coefs = prior = np.array([self.intercept, *self.weights])

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            log_loss = totals @ np.logaddexp(0, logits) - positives @ logits
            return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design_matrix @ coefs)
            gradient = design_matrix.T @ (totals * probs - positives) + penalty * (
                coefs - prior
            )
            hessian = (design_matrix.T * (totals * probs * (1 - probs))) @ design_matrix
            step = np.linalg.solve(hessian + penalty * np.eye(len(prior)), gradient)
            if np.abs(step).max() < 1e-7:
                break
            coefs = min(coefs - np.outer(_STEP_LENGTHS, step), key=loss)
        return Logistic(float(coefs[0]), tuple(coefs[1:].tolist()))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
