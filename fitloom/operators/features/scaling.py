"""Standard and min-max scaling. Statistics are computed in one aggregation and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_columns
from fitloom.functions.base import ColumnLike
from fitloom.functions.scalars import finite_or_null, is_finite
from fitloom.runtime import collect_bounded

MAX_FEATURES = 10_000


@dataclass(frozen=True, eq=False)
class Scaler:
    """Scales features as (value - offset) / divisor, with one offset and divisor per feature."""

    offsets: np.ndarray
    divisors: np.ndarray

    def columns(self, values: Sequence[ColumnLike]) -> list[Column]:
        """Scale one column per feature. Non-finite values become null."""
        operands = zip(
            values, self.offsets.tolist(), self.divisors.tolist(), strict=True
        )
        return [
            (finite_or_null(value) - offset) / divisor
            for value, offset, divisor in operands
        ]

    def array(self, values: ColumnLike) -> Column:
        """Scale an array of finite features."""
        operands = zip(
            to_columns(values, len(self.offsets)),
            self.offsets.tolist(),
            self.divisors.tolist(),
            strict=True,
        )
        return F.array(
            *[(value - offset) / divisor for value, offset, divisor in operands]
        )


@dataclass(frozen=True, eq=False)
class FeatureStatistics:
    """Mean, population standard deviation, min and max of each feature's finite values, or zeros if it has none."""

    mean: np.ndarray
    deviation: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, features: ColumnLike, num_features: int
    ) -> FeatureStatistics:
        """Compute statistics for each position of an array column."""
        values = df.select(F.posexplode(features)).filter(is_finite("col"))
        stats_df = values.groupBy("pos").agg(
            F.avg("col"), F.stddev_pop("col"), F.min("col"), F.max("col")
        )
        stats = np.zeros((num_features, 4))
        for position, mean, stddev, low, high in collect_bounded(
            stats_df, MAX_FEATURES, "features"
        ):
            stats[position] = (
                (low, 0.0, low, high) if low == high else (mean, stddev, low, high)
            )
        return cls(*stats.T)

    def standard(self) -> Scaler:
        """Return a scaler to zero mean and unit population standard deviation. Constant features become 0."""
        return Scaler(self.mean, np.where(self.deviation > 0, self.deviation, 1.0))

    def min_max(self) -> Scaler:
        """Return a scaler to the range [0, 1]. Constant features become 0."""
        return Scaler(
            self.minimum,
            np.where(self.maximum > self.minimum, self.maximum - self.minimum, 1.0),
        )

    def by_maximum(self, epsilon: float = 1e-4) -> Scaler:
        """Return a scaler for (value - minimum) / (maximum + epsilon), which keeps non-negative intensities below 1."""
        return Scaler(self.minimum, self.maximum + epsilon)

    def after(self, scaler: Scaler) -> FeatureStatistics:
        """Return the feature statistics after applying `scaler`."""
        mean, low, high = (
            (stat - scaler.offsets) / scaler.divisors
            for stat in (self.mean, self.minimum, self.maximum)
        )
        return FeatureStatistics(mean, self.deviation / scaler.divisors, low, high)


def standardize(
    df: DataFrame, num_features: int, fit_on: Column | None = None
) -> DataFrame:
    """Standardise the `features` array. If given, `fit_on` selects the rows to fit on, to avoid test data leakage."""
    train_df = df if fit_on is None else df.filter(fit_on)
    return df.withColumn(
        "features",
        FeatureStatistics.of(train_df, "features", num_features)
        .standard()
        .array("features"),
    )
