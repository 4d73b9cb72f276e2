"""Test screening validation, resampling and ensembles with exact values where possible, otherwise held-out metrics."""

import math
from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose
from fitloom.plans import screenings, streams
from tests.support import (
    auc,
    fit_logistic,
    frame,
    logistic,
    pairwise_squared_distances,
    read_pandas,
    read_report,
    standardized,
    add_intercept_column,
)

FEATURES = list(screenings.FEATURES)


@pytest.fixture(scope="module")
def labelled(data_dir):
    return (
        read_pandas(data_dir, "screenings")
        .query("outcome in (0, 1)")
        .sort_values("patient_id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def complete(labelled):
    return labelled[np.isfinite(labelled[FEATURES]).all(axis=1)].reset_index(drop=True)


def held_out_auc(rows, score_col):
    rows = rows[rows.split == "test"] if "split" in rows else rows
    return auc(rows.outcome, rows[score_col])


def assert_reported_accuracy(report_dir, rows, scores):
    """Assert each model's reported test accuracy matches these rows and is close to its cross-validation accuracy."""
    report = read_report(report_dir, "accuracy").set_index("model")
    assert report.test_accuracy.to_dict() == pytest.approx(
        scores.gt(0.5).eq(rows.outcome, axis=0).mean().to_dict()
    )
    assert_allclose(report.cv_mean, report.test_accuracy, atol=0.08)


def test_split_and_folds(spark, data_dir, labelled):
    actual = frame(screenings.screening_split_folds(spark, data_dir), "shuffle_index")
    test_size = math.ceil(3 * len(labelled) / 10)
    test = actual[:test_size]
    train = actual[test_size:]
    assert actual.shuffle_index.tolist() == list(range(len(labelled)))
    assert sorted(actual.patient_id) == labelled.patient_id.tolist()
    assert abs(actual.patient_id.corr(actual.shuffle_index)) < 4 / math.sqrt(
        len(actual)
    )
    assert (set(test.split), set(train.split)) == ({"test"}, {"train"})
    assert test[["fold", "stratified_fold"]].isna().all(axis=None)
    assert_allclose(train.fold, np.arange(len(train)) % 5)
    assert_allclose(train.stratified_fold, train.groupby("outcome").cumcount() % 5)


def test_cross_validation(spark, data_dir, complete, tmp_path):
    is_test = (complete.patient_id % 10 < 3).to_numpy()
    labels = complete.outcome.to_numpy()
    folds = np.where(is_test, -1, complete.groupby([is_test, labels]).cumcount() % 5)
    actual = frame(
        screenings.screening_cross_validation(spark, data_dir, str(tmp_path)), "fold"
    )
    assert actual.fold.tolist() == [-1, 0, 1, 2, 3, 4]
    for row in actual.itertuples(index=False):
        is_train = ~is_test & (folds != row.fold)
        is_eval = folds == row.fold
        features = standardized(complete[FEATURES].to_numpy(), is_train)
        p = logistic(
            add_intercept_column(features)
            @ fit_logistic(features[is_train], labels[is_train], 1)
        )
        correct = (p > 0.5) == labels
        f1 = (
            2
            * np.sum(labels[is_eval] * (p[is_eval] > 0.5))
            / np.sum(labels[is_eval] + (p[is_eval] > 0.5))
        )
        class_counts = np.bincount(labels[is_train].astype(int))
        assert_allclose(
            row[1:],
            [
                *class_counts,
                correct[is_train].mean(),
                correct[is_eval].mean(),
                f1,
                auc(labels[is_eval], p[is_eval]),
            ],
        )
    summary = read_report(tmp_path, "fold_summary")
    fold_metrics = actual[actual.fold >= 0][summary.measure]
    assert_allclose(
        summary[["mean", "deviation"]].T,
        [fold_metrics.mean(), fold_metrics.std(ddof=0)],
    )


def test_optimal_cutoff(spark, data_dir, complete):
    is_train = (complete.patient_id % 10 >= 3).to_numpy()
    features = complete[FEATURES].to_numpy()
    labels = complete.outcome.to_numpy()
    p = logistic(
        add_intercept_column(features)
        @ fit_logistic(features[is_train], labels[is_train], 1)
    )

    def compute_metrics(cutoff, mask):
        correct = (p >= cutoff) == labels
        return (
            correct[mask & (labels == 1)].mean(),
            correct[mask & (labels == 0)].mean(),
            correct[mask].mean(),
        )

    optimal = min(
        p[is_train],
        key=lambda cutoff: (
            abs(np.subtract(*compute_metrics(cutoff, is_train)[:2])),
            -cutoff,
        ),
    )
    expected = [
        [cutoff, *compute_metrics(cutoff, mask)]
        for cutoff in (0.5, optimal)
        for mask in (~is_train, is_train)
    ]
    assert_allclose(
        frame(
            screenings.screening_optimal_cutoff(spark, data_dir), "cutoff", "split"
        ).iloc[:, 2:],
        expected,
    )


def test_streaming_scores_match_batch_model(spark, data_dir):
    rows = (
        read_pandas(data_dir, "screenings")
        .sort_values("patient_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    is_train = (
        rows[FEATURES].notna().all(axis=1) & rows.outcome.isin([0, 1])
    ).to_numpy()
    features = standardized(rows[FEATURES].to_numpy(), is_train)
    expected = logistic(
        add_intercept_column(features)
        @ fit_logistic(features[is_train], rows.outcome[is_train].to_numpy(), 1)
    )
    actual = frame(streams.stream_screening_scores(spark, data_dir), "patient_id")
    assert_allclose(actual.probability, expected)
    assert_allclose(actual.predicted, expected.round())


def test_random_resampling(spark, data_dir, labelled):
    actual = frame(
        screenings.screening_random_resampling(spark, data_dir),
        "method",
        "patient_id",
        "copy_no",
    )
    oversampled, undersampled = (rows for _, rows in actual.groupby("method"))
    class_counts = labelled.outcome.value_counts()
    assert undersampled.outcome.value_counts().tolist() == [class_counts.min()] * 2
    assert oversampled.outcome.value_counts().tolist() == [class_counts.max()] * 2
    assert (
        oversampled[oversampled.copy_no == 0].patient_id.tolist()
        == labelled.patient_id.tolist()
    )
    assert_allclose(actual.copy_no, actual.groupby(["method", "patient_id"]).cumcount())
    assert_allclose(
        actual.outcome, labelled.set_index("patient_id").outcome[actual.patient_id]
    )


def test_smote(spark, data_dir, complete):
    minority = complete[complete.outcome == 1].set_index("patient_id")[FEATURES]
    actual = frame(screenings.screening_smote(spark, data_dir), "synthetic_no")
    assert actual.synthetic_no.tolist() == list(
        range(len(complete) - 2 * len(minority))
    )
    base_samples = minority.loc[actual.base_id].to_numpy()
    neighbours = minority.loc[actual.neighbour_id].to_numpy()
    assert_allclose(
        np.vstack(actual.features),
        base_samples + actual.gap.to_numpy()[:, None] * (neighbours - base_samples),
    )
    fifth_neighbour_sq_dist = np.sort(
        pairwise_squared_distances(base_samples, minority.to_numpy()), axis=1
    )[:, 5]
    assert (
        np.mean(
            ((base_samples - neighbours) ** 2).sum(axis=1)
            <= fifth_neighbour_sq_dist + 1e-6
        )
        >= 0.98
    )
    assert (actual.base_id != actual.neighbour_id).all()
    assert actual.gap.mean() == pytest.approx(0.5, abs=0.05)


def test_resampling_comparison(spark, data_dir, complete):
    class_counts = complete[complete.patient_id % 10 >= 3].outcome.value_counts()
    actual = frame(screenings.resampling_comparison(spark, data_dir), "method")
    assert actual.method.tolist() == ["over", "smote", "under"]
    assert (
        actual.negatives.tolist()
        == actual.positives.tolist()
        == [class_counts.max(), class_counts.max(), class_counts.min()]
    )
    assert ((actual.test_auc >= 0.58) & (actual.test_auc < actual.train_auc)).all()


def test_rbf_svm(spark, data_dir, complete):
    actual = frame(screenings.screening_rbf_svm(spark, data_dir), "patient_id")
    assert held_out_auc(actual, "margin") >= 0.7
    assert actual.sort_values("margin").probability.is_monotonic_increasing
    assert (
        actual.margin.groupby([complete[name] for name in FEATURES]).nunique() == 1
    ).all()


def test_perceptron(spark, data_dir, complete):
    actual = frame(screenings.screening_perceptron(spark, data_dir), "patient_id")
    design = add_intercept_column(complete[FEATURES])
    assert_allclose(
        design @ np.linalg.lstsq(design, actual.activation, rcond=None)[0],
        actual.activation,
        atol=1e-10,
    )
    assert auc(actual.outcome, actual.activation) >= 0.75


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [
        (screenings.screening_mlp, 0.75),
    ],
)
def test_probabilities_meet_minimum_held_out_auc(spark, data_dir, job, least_auc):
    actual = frame(job(spark, data_dir), "patient_id")
    assert held_out_auc(actual, "probability") >= least_auc
    assert (actual.predicted == (actual.probability > 0.5)).all()
