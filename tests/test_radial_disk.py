"""Tests for disk usage while fitting an SVM with an RBF kernel."""

import numpy as np

from fitloom.operators.linear.svm import RbfSvm
from fitloom.operators.validation.examples import TEST_FOLD
from fitloom.runtime import MaterializedStep
from tests.support import make_examples, measure_leftover_bytes


def test_rbf_features_are_not_materialized(spark, monkeypatch):
    monkeypatch.setattr(MaterializedStep, "discard", lambda _: None)
    features = np.random.default_rng(0).normal(size=(1_000, 8))
    labels = (features**2).sum(axis=1) > 8
    models, bytes_written = measure_leftover_bytes(
        spark, lambda: RbfSvm().fit(make_examples(spark, features, labels))
    )
    assert np.mean((models[TEST_FOLD].margin(features) > 0) == labels) > 0.9
    assert bytes_written < 3 * features.nbytes
