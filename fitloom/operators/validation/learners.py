"""Binary classifier interfaces for cross-validation, hyperparameter search, voting and stacking."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.linalg.blocks import numpy_udf
from fitloom.operators.validation.examples import (
    EXAMPLE_COLUMNS,
    TEST_FOLD,
    is_training,
)
from fitloom.runtime import run_concurrently

SCORE_COLUMNS = ("id", "label", "fold", "probability")


class Learner(ABC):
    """Base class for an unfitted binary classifier and its hyperparameters."""

    @abstractmethod
    def held_out_scores(
        self, examples: DataFrame, holdouts: Sequence[int]
    ) -> DataFrame:
        """Return out-of-fold predictions (`SCORE_COLUMNS`) for the rows in the `holdouts` folds."""

    @classmethod
    def score_several(
        cls,
        learners: Mapping[str, Learner],
        examples: DataFrame,
        holdouts: Sequence[int],
    ) -> DataFrame:
        """Return scores for several learners of this type, keyed by `model`. Override to share computation."""
        tasks = [
            partial(learner.held_out_scores, examples, holdouts)
            for learner in learners.values()
        ]
        results = zip(
            learners, run_concurrently(examples.sparkSession, tasks), strict=True
        )
        return union_by_name(
            *[
                scores.select(F.lit(name).alias("model"), *SCORE_COLUMNS)
                for name, scores in results
            ]
        )


def score_models(
    learners: Mapping[str, Learner], examples: DataFrame, holdouts: Sequence[int]
) -> DataFrame:
    """Return out-of-fold predictions for learners of any type, with each learner's name in the `model` column."""
    by_type: dict[type[Learner], dict[str, Learner]] = {}
    for name, learner in learners.items():
        by_type.setdefault(type(learner), {})[name] = learner
    tasks = [
        partial(learner_cls.score_several, group, examples, holdouts)
        for learner_cls, group in by_type.items()
    ]
    return union_by_name(*run_concurrently(examples.sparkSession, tasks))


class Model(Protocol):
    """A fitted binary classifier whose size does not depend on the number of rows."""

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""


class ModelLearner(Learner):
    """A learner that produces fitted `Model` instances."""

    @abstractmethod
    def fit(
        self, examples: DataFrame, holdouts: Sequence[int] = (TEST_FOLD,)
    ) -> Mapping[int, Model]:
        """Fit one model per holdout fold, sharing each pass over the data between all models."""

    def held_out_scores(
        self, examples: DataFrame, holdouts: Sequence[int]
    ) -> DataFrame:
        return score_held_out(self.fit(examples, holdouts), examples)


def score_held_out(models: Mapping[int, Model], examples: DataFrame) -> DataFrame:
    """Score each row with the model that held out its fold. Rows in folds without a model are dropped."""

    def score_batch(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        probability = np.empty(len(folds))
        for holdout in np.unique(folds):
            probability[folds == holdout] = models[holdout].probability(
                features[folds == holdout]
            )
        return probability

    held_out = examples.filter(F.col("fold").isin(*models))
    return held_out.withColumn(
        "probability", numpy_udf(score_batch, "double")("features", "fold")
    ).select(*SCORE_COLUMNS)


@dataclass(frozen=True)
class SparkEstimator(Learner):
    """Adapter for a `pyspark.ml` probabilistic classifier or pipeline that uses the default column names."""

    estimator: Estimator

    def held_out_scores(
        self, examples: DataFrame, holdouts: Sequence[int]
    ) -> DataFrame:
        vectors = examples.select(*EXAMPLE_COLUMNS).withColumn(
            "features", array_to_vector("features")
        )

        def score_fold(holdout: int) -> DataFrame:
            model = self.estimator.copy().fit(
                vectors.filter(is_training() & (F.col("fold") != holdout))
            )
            scored = model.transform(vectors.filter(F.col("fold") == holdout))
            return scored.withColumn(
                "probability", vector_to_array("probability")[1]
            ).select(*SCORE_COLUMNS)

        return union_by_name(
            *run_concurrently(
                examples.sparkSession,
                [partial(score_fold, holdout) for holdout in holdouts],
            )
        )
