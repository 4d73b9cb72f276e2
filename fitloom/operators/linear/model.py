"""A fitted linear model and its prediction functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from fitloom.functions.arrays import to_columns
from fitloom.functions.base import ColumnLike
from fitloom.functions.scalars import weighted_sum


def expit(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, preserving accuracy in both tails."""
    return 1 / (1 + np.exp(np.minimum(-values, 700)))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model of the form `intercept + weights @ features`."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def from_coefficients(cls, coefficients: np.ndarray) -> LinearModel:
        """Create a model from a coefficient vector whose first element is the intercept."""
        return cls(float(coefficients[0]), coefficients[1:])

    def of(self, values: Sequence[ColumnLike]) -> Column:
        """Evaluate the linear predictor on scalar columns, one per weight."""
        return weighted_sum(values, self.weights, self.intercept)

    def margin(self, features: ColumnLike = "features") -> Column:
        """Evaluate the linear predictor on an array column."""
        return self.of(to_columns(features, len(self.weights)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the logistic sigmoid of the linear predictor for each row of a feature matrix."""
        return expit(self.intercept + (features * self.weights).sum(axis=1))
