"""Gaussian naive Bayes, fitted in a single aggregation and applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions import arrays
from fitloom.operators.features.encoding import MAX_LEVELS
from fitloom.runtime import collect_bounded


@dataclass(frozen=True, eq=False)
class GaussianNaiveBayes:
    """A fitted model holding the sorted classes, their priors, and per-class feature means and variances."""

    classes: list[Any]
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, width: int, variance_floor: float = 1e-9
    ) -> GaussianNaiveBayes:
        """Fit the model on the `features` column, ignoring unlabelled rows."""
        features = arrays.to_columns("features", width)
        class_stats = (
            df.dropna(subset=[label])
            .groupBy(label)
            .agg(
                F.count("*"),
                F.array(*map(F.avg, features)),
                F.array(*map(F.var_pop, features)),
            )
        )
        rows = sorted(collect_bounded(class_stats, MAX_LEVELS, "classes"))
        counts = np.array([row[1] for row in rows])
        means, variances = (
            np.array([row[index] for row in rows]).reshape(len(rows), width)
            for index in (2, 3)
        )
        return cls(
            [row[0] for row in rows],
            counts / counts.sum(),
            means,
            variances + variance_floor,
        )

    def posteriors(self) -> Column:
        """Return an array column of posterior class probabilities, given each row's `features`."""
        constants = np.log(self.priors) - np.log(self.variances).sum(axis=1) / 2
        means, variances = (
            F.lit(matrix.tolist()).cast("array<array<double>>")
            for matrix in (self.means, self.variances)
        )
        features = arrays.to_columns("features", self.means.shape[1])

        def log_joint(constant: Column, c: Column) -> Column:
            return (
                constant
                - sum(
                    (x - means[c][i]) ** 2 / variances[c][i]
                    for i, x in enumerate(features)
                )
                / 2
            )

        return arrays.softmax(
            F.transform(F.lit(constants.tolist()).cast("array<double>"), log_joint)
        )
