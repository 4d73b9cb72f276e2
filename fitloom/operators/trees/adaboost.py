"""Discrete AdaBoost with decision stumps split by Gini impurity.

Sample weights are derived from the accumulated votes, so no weights are stored or updated between passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.linalg.blocks import Block, Fit, fit_together
from fitloom.operators.trees.binning import Bins
from fitloom.operators.trees.histograms import (
    MAX_GRID,
    best_cuts,
    histograms,
    row_weights,
    weighted_rows,
)
from fitloom.operators.validation.examples import TEST_FOLD, training_mask
from fitloom.operators.validation.learners import ModelLearner


@dataclass(frozen=True, eq=False)
class BoostedStumps:
    """A fitted AdaBoost model. Its stumps are summed into one lookup table of signed votes by feature and bin."""

    bins: Bins
    first_votes: np.ndarray
    votes: np.ndarray
    total_weight: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of votes for class 1."""
        score = _summed_votes(self.votes, self.bins.encode(features)) / (
            self.total_weight or 1.0
        )
        return np.clip((1 + score) / 2, 0, 1)

    def first_stump(self, features: np.ndarray) -> np.ndarray:
        """Predict the class using only the first stump."""
        return (_summed_votes(self.first_votes, self.bins.encode(features)) > 0).astype(
            int
        )


@dataclass(frozen=True)
class AdaBoost(ModelLearner):
    """AdaBoost learner. Stops early if a stump is no better than chance, or has zero error and is then used alone.

    Every threshold is evaluated, unless `max_bins` limits each feature to that many quantile bins.
    """

    rounds: int = 100
    rate: float = 0.1
    max_bins: int | None = None
    max_grid: int = MAX_GRID

    def fit(
        self, examples: DataFrame, holdouts: Sequence[int] = (TEST_FOLD,)
    ) -> dict[int, BoostedStumps]:
        with weighted_rows(examples, self.max_grid, self.max_bins) as (rows, bins):
            return fit_together(
                rows, {holdout: self._passes(bins, holdout) for holdout in holdouts}
            )

    def _passes(self, bins: Bins, holdout: int) -> Fit[BoostedStumps]:
        first_votes = votes = np.zeros((bins.width, bins.count))
        total_weight = 0.0
        for iteration in range(self.rounds if bins.width else 0):
            stump, error = _best_stump(
                (yield partial(_class_weight_histogram, holdout, votes, bins.sizes)),
                bins.sizes,
            )
            if iteration == 0:
                first_votes = stump
            if error == 0:
                return BoostedStumps(bins, first_votes, stump, 1.0)
            if error >= 0.5:
                break
            weight = self.rate * math.log((1 - error) / error)
            votes = votes + weight * stump
            total_weight += weight
        return BoostedStumps(bins, first_votes, votes, total_weight)


def _summed_votes(votes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return sum(
        feature_votes[feature_codes]
        for feature_votes, feature_codes in zip(votes, codes.T, strict=True)
    )


def _class_weight_histogram(
    holdout: int, votes: np.ndarray, sizes: np.ndarray, block: Block
) -> np.ndarray:
    """Sum the current sample weights by class and bin."""
    is_positive = block["label"] == 1
    margins = np.where(is_positive, 1, -1) * _summed_votes(votes, block["codes"])
    weights = training_mask(block, holdout) * row_weights(block) * np.exp(-margins / 2)
    class_weights = weights * ~is_positive, weights * is_positive
    return histograms(
        block["codes"], np.zeros(len(weights), int), 1, class_weights, sizes
    )


def _gini_purity(weights: np.ndarray) -> np.ndarray:
    return (weights**2).sum(axis=0) / np.maximum(weights.sum(axis=0), 1e-300)


def _best_stump(histogram: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the best stump as a lookup table of -1 and 1 votes, and its weighted error."""
    (feature,), (cut,), child_weights = best_cuts(histogram, sizes, _gini_purity)
    negatives, positives = child_weights[:, 0]
    error = (
        np.minimum(negatives, positives).sum() / child_weights.sum()
        if child_weights.any()
        else 0.5
    )

    stump = np.zeros((len(sizes), sizes.max()))
    left_vote, right_vote = np.where(positives > negatives, 1.0, -1.0)
    stump[feature] = np.where(np.arange(stump.shape[1]) <= cut, left_vote, right_vote)
    return stump, error
