"""Tests for metrics, resampling and hyperparameter search on datasets small enough to verify by hand."""

import numpy as np
import pytest
from fitloom.operators.validation import metrics
from fitloom.operators.validation.examples import (
    TEST_FOLD,
    with_folds,
    with_random_split,
)
from fitloom.runtime import local_table


def test_binary_metrics_with_ties_and_a_single_class(spark):
    rows = [
        ("both", 1, 0.9),
        ("both", 1, 0.5),
        ("both", 0, 0.5),
        ("both", 0, 0.1),
        ("both", 0, None),
        ("one", 0, 0.2),
    ]
    metrics_df = metrics.binary_metrics(
        local_table(spark, rows, "g string, label int, probability double"),
        ["g"],
        ["accuracy", "f1", "auc"],
    )
    assert sorted(metrics_df.collect()) == [
        ("both", 4, 0.75, 2 / 3, 0.875),
        ("one", 1, 1, None, None),
    ]


def test_class_report_includes_classes_seen_only_in_predictions(spark):
    predictions_df = local_table(
        spark, ["aa", "ab", "ac", "bb", ("b", None)], "actual string, predicted string"
    )
    report = sorted(
        metrics.class_report(
            metrics.confusion_matrix(predictions_df, "actual", "predicted")
        ).collect()
    )
    assert report == [
        ("a", 3, 1, 1 / 3, 0.5),
        ("b", 2, 0.5, 0.5, 0.5),
        ("c", 0, 0, 0, 0),
    ]
