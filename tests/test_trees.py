"""Tests that tree models match exhaustive search regardless of how the work is distributed."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from fitloom.operators.trees.adaboost import AdaBoost
from fitloom.operators.validation.examples import TEST_FOLD
from tests.support import make_examples, frame


@pytest.fixture(scope="module")
def data():
    """Return low-cardinality features, so every threshold is a split candidate, and their labels.

    A third of the rows share one feature vector, which appears with both labels.
    """
    rng = np.random.default_rng(0)
    features = rng.integers(0, 12, (360, 4)) * [1, 1, 1, 0]
    features[::3] = features[0]
    return features.astype(float), (
        features[:, 0] + features[:, 1] + rng.normal(0, 4, 360) > 14
    ).astype(int)


@pytest.fixture(scope="module")
def folded(spark, data):
    return make_examples(spark, *data, folds=np.arange(360) % 4 - 1)


def all_splits(features):
    return [
        values <= threshold
        for values in features.T
        for threshold in np.unique(values)[:-1]
    ]


def impurity(labels, weights, criterion="gini"):
    probs = np.bincount(labels, weights) / weights.sum()
    probs = probs[probs > 0]
    return weights.sum() * (
        probs @ (1 - probs) if criterion == "gini" else -probs @ np.log2(probs)
    )


def split_impurity(left_mask, labels, weights, criterion="gini"):
    return sum(
        impurity(labels[mask], weights[mask], criterion)
        for mask in (left_mask, ~left_mask)
    )


@pytest.mark.parametrize("learner", [AdaBoost(rounds=5)])
def test_held_out_labels_do_not_leak_into_training(folded, learner):
    flipped_df = folded.selectExpr(
        "id", "features", "if(fold <= 0, 1 - label, label) AS label", "fold"
    )
    before, after = (
        frame(learner.held_out_scores(df, [0]), "id").probability
        for df in (folded, flipped_df)
    )
    assert_allclose(before, after)


@pytest.mark.parametrize("max_grid", [0, 10_000])
def test_adaboost_matches_per_row_reweighting(spark, data, max_grid):
    (features, labels), weights, votes, alpha_sum = (
        data,
        np.ones(360),
        np.zeros(360),
        0.0,
    )
    for _ in range(12):
        left_mask = min(
            all_splits(features),
            key=lambda split: split_impurity(split, labels, weights),
        )
        predicted = np.where(
            left_mask,
            *(
                np.bincount(labels[mask], weights[mask]).argmax()
                for mask in (left_mask, ~left_mask)
            ),
        )
        error = weights[predicted != labels].sum() / weights.sum()
        alpha = 0.5 * np.log((1 - error) / error)
        weights *= np.exp(alpha * (predicted != labels))
        votes = votes + alpha * predicted
        alpha_sum = alpha_sum + alpha
    model = AdaBoost(rounds=12, rate=0.5, max_grid=max_grid).fit(
        make_examples(spark, *data)
    )[TEST_FOLD]
    assert_allclose(model.probability(features), votes / alpha_sum, atol=1e-12)


def test_zero_error_stump_determines_predictions(spark):
    features = np.arange(10.0)[:, None]
    model = AdaBoost().fit(make_examples(spark, features, features[:, 0] > 3))[
        TEST_FOLD
    ]
    assert (
        model.probability(features).tolist()
        == model.first_stump(features).tolist()
        == [0] * 4 + [1] * 6
    )
