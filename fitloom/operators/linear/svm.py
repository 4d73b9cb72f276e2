"""Support vector classifiers, fitted in the primal so that the cost is linear in the number of rows."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.base import any_of
from fitloom.operators.frames.rows import sample_rows
from fitloom.operators.linalg.blocks import (
    Block,
    Blocks,
    Fit,
    fit_together,
    combine_fits,
    with_block_transform,
    to_numpy,
)
from fitloom.operators.linear.model import LinearModel, expit
from fitloom.operators.linear.newton import Design, Objective, labelled_rows, log_loss
from fitloom.operators.neighbours.cells import squared_distances
from fitloom.operators.validation.examples import (
    EXAMPLE_COLUMNS,
    TEST_FOLD,
    feature_count,
    is_training,
)
from fitloom.operators.validation.learners import ModelLearner


def smooth_hinge(
    softness: float, margin: np.ndarray, sign: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hinge loss for -1/1 targets, smoothed over a width of about `softness`, and its derivatives."""
    violation = (1 - sign * margin) / softness
    sigmoid = expit(violation)
    return (
        softness * np.logaddexp(0, violation),
        -sign * sigmoid,
        sigmoid * expit(-violation) / softness,
    )


def _fit_smoothed_hinge(
    design: Design, width: int, c: float, softnesses: Sequence[float]
) -> Fit[LinearModel]:
    """Approximate the hinge loss optimum by progressively reducing the smoothing, warm-starting each fit."""
    coefs = np.zeros(width + 1)
    for softness in softnesses:
        objective = Objective(design, partial(smooth_hinge, softness), l2=1 / c)
        coefs = (
            yield from objective.minimise(coefs, tolerance=softness / 4, max_steps=12)
        ).coefficients
    return LinearModel.from_coefficients(coefs)


def _class_pair_rows(
    first: int, second: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    features, labels = labelled_rows(block)
    in_pair = (labels == first) | (labels == second)
    return features[in_pair], np.where(labels[in_pair] == first, 1.0, -1.0)


@dataclass(frozen=True)
class PairwiseSvm:
    """A one-vs-one linear SVM with a hyperplane per class pair. A positive margin predicts the pair's first class."""

    classes: int
    planes: Mapping[tuple[int, int], LinearModel]

    @classmethod
    def fit(
        cls, examples: DataFrame, width: int, class_count: int, c: float = 1.0
    ) -> PairwiseSvm:
        """Minimise |w|^2 / 2 + `c` * (total hinge loss) for every class pair, sharing each pass over the data."""
        softnesses = 0.25 ** np.arange(1, 7)
        pairs = itertools.combinations(range(class_count), 2)
        fits = {
            pair: _fit_smoothed_hinge(
                partial(_class_pair_rows, *pair), width, c, softnesses
            )
            for pair in pairs
        }
        with Blocks.of(examples.select(*EXAMPLE_COLUMNS)) as blocks:
            return cls(class_count, fit_together(blocks, fits))

    def predicted(self) -> Column:
        """Predict the class with the most pairwise votes, breaking ties by the lowest class index."""
        votes = [F.lit(0)] * self.classes
        for (first, second), plane in self.planes.items():
            vote_for_first = (plane.margin() >= 0).cast("int")
            votes[first], votes[second] = (
                votes[first] + vote_for_first,
                votes[second] + 1 - vote_for_first,
            )
        return argmax(F.array(*votes).cast("array<int>"))

    def is_support(self, tolerance: float = 1e-3) -> Column:
        """Flag support vectors: training rows on or inside the margin of any hyperplane involving their class."""
        return is_training() & any_of(
            (F.col("label") == label) & (sign * plane.margin() <= 1 + tolerance)
            for pair, plane in self.planes.items()
            for label, sign in zip(pair, (1, -1), strict=True)
        )


@dataclass(frozen=True, eq=False)
class RbfFeatures:
    """A Nystroem feature map that approximates an RBF kernel from a few landmarks (Williams and Seeger, 2001)."""

    landmarks: np.ndarray
    gamma: float
    mixing: np.ndarray

    @classmethod
    def around(cls, landmarks: np.ndarray, gamma: float) -> RbfFeatures:
        """Build the feature map from `landmarks`, which may contain duplicates."""
        eigvals, eigvecs = np.linalg.eigh(
            np.exp(-gamma * squared_distances(landmarks, landmarks))
        )
        is_nonzero = eigvals > 1e-8
        return cls(
            landmarks, gamma, eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero])
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return (
            np.exp(-self.gamma * squared_distances(features, self.landmarks))
            @ self.mixing
        )


@dataclass(frozen=True, eq=False)
class RbfSvmModel:
    """A hyperplane in RBF feature space, with Platt scaling to convert margins to probabilities."""

    expand: RbfFeatures
    plane: LinearModel
    calibration: LinearModel

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the decision value, rounded so that it does not depend on a row's position in its batch."""
        return np.round(
            self.plane.intercept + self.expand(features) @ self.plane.weights, 9
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return self.calibration.probability(self.margin(features)[:, None])


@dataclass(frozen=True)
class RbfSvm(ModelLearner):
    """An SVM with the RBF kernel exp(-gamma * squared distance); gamma defaults to 1 / (number of features)."""

    c: float = 1.0
    gamma: float | None = None
    landmarks: int = 128
    seed: int = 0

    def fit(
        self, examples: DataFrame, holdouts: Sequence[int] = (TEST_FOLD,)
    ) -> dict[int, RbfSvmModel]:
        width = feature_count(examples)
        train_df = examples.filter(is_training())
        sample = (
            sample_rows(train_df, "id", self.landmarks, self.seed)
            .select("features")
            .toArrow()
        )
        landmarks = to_numpy(sample["features"]).reshape(len(sample), width)
        feature_map = RbfFeatures.around(landmarks, self.gamma or 1 / max(width, 1))
        fits = combine_fits(
            {holdout: self._passes(feature_map, holdout) for holdout in holdouts}
        )
        # RBF features are many times larger than the input, so recompute them on each pass and share them across fits.
        rbf_fits = with_block_transform(
            fits, lambda block: block | {"features": feature_map(block["features"])}
        )
        with Blocks.of(examples.select(*EXAMPLE_COLUMNS), min_rows=500) as blocks:
            return fit_together(blocks, {0: rbf_fits})[0]

    def _passes(self, feature_map: RbfFeatures, holdout: int) -> Fit[RbfSvmModel]:
        def get_training_data(block: Block) -> tuple[np.ndarray, np.ndarray]:
            features, labels = labelled_rows(block, holdout)
            return features, 2 * labels - 1

        plane = yield from _fit_smoothed_hinge(
            get_training_data,
            feature_map.mixing.shape[1],
            self.c,
            softnesses=(0.4, 0.1),
        )

        def get_calibration_data(block: Block) -> tuple[np.ndarray, np.ndarray]:
            features, labels = labelled_rows(block, holdout)
            return (plane.intercept + features @ plane.weights)[:, None], labels

        calibration = yield from Objective(
            get_calibration_data, log_loss, l2=1.0
        ).minimise(np.array([0.0, 1.0]), tolerance=1e-3)
        return RbfSvmModel(feature_map, plane, calibration.model)
