"""Score a stream with a saved, batch-trained model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.functions.scalars import finite_or_null, sigmoid
from fitloom.operators.features.scaling import FeatureStatistics, Scaler
from fitloom.operators.linear.logistic import Logistic
from fitloom.operators.linear.model import LinearModel
from fitloom.operators.validation.examples import TEST_FOLD
from fitloom.operators.validation.metrics import predicted_class
from fitloom.runtime import local_table
from fitloom.sources import filesystem
from fitloom.streaming.running import append_to_files

_SCORER_SCHEMA = "features array<string>, means array<double>, scales array<double>, intercept double, weights array<double>"


@dataclass(frozen=True, eq=False)
class Scorer:
    """A scaler and the logistic regression model fitted on its output. Both are saved in one row to keep them in sync."""

    features: Sequence[str]
    scaler: Scaler
    model: LinearModel

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], c: float = 1.0
    ) -> Scorer:
        """Fit the scaler and model on examples built from the columns named in `features`."""
        scaler = FeatureStatistics.of(examples, "features", len(features)).standard()
        model = Logistic(c).fit(
            examples.withColumn("features", scaler.array("features"))
        )[TEST_FOLD]
        return cls(
            features,
            scaler,
            LinearModel(model.intercept, np.resize(model.weights, len(features))),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorer | None:
        """Load the scorer from `folder`, or return None if none has been saved."""
        if not filesystem.exists(spark, f"{folder}/_SUCCESS"):
            return None
        row = spark.read.schema(_SCORER_SCHEMA).parquet(folder).first()
        scaler = Scaler(np.array(row.means), np.array(row.scales))
        return cls(
            row.features, scaler, LinearModel(row.intercept, np.array(row.weights))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scorer to `folder`, which may exist from a failed attempt but must not already contain a scorer."""
        row = (
            list(self.features),
            self.scaler.offsets,
            self.scaler.divisors,
            self.model.intercept,
            self.model.weights,
        )
        local_table(spark, [row], _SCORER_SCHEMA).write.parquet(folder, mode="append")

    def probability(self) -> Column:
        """Return the probability of label 1, or null if a feature is missing or no model could be fitted."""
        return finite_or_null(
            sigmoid(self.model.of(self.scaler.columns(self.features)))
        )


def score_stream(stream: DataFrame, key: str, scorer: Scorer, folder: str) -> DataFrame:
    """Append each input row's `probability` and `predicted` class to `folder`/table and return the full table."""
    scored = stream.select(key, scorer.probability().alias("probability"))
    return append_to_files(scored.withColumn("predicted", predicted_class()), folder)
