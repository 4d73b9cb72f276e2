"""Test the regression jobs against NumPy reference implementations on the full sample tables."""

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from fitloom.plans import grades, houses, shapes
from fitloom.sources.delimited import read_delimited
from tests.support import (
    auc,
    fit_logistic,
    frame,
    logistic,
    read_pandas,
    add_intercept_column,
)


@pytest.fixture(scope="module")
def records(data_dir):
    rows = read_pandas(data_dir, "study_records")
    return rows[np.isfinite(rows.hours_studied)]


@pytest.fixture(scope="module")
def graded(records):
    return records.dropna(subset="test_grade")


@pytest.fixture(scope="module")
def sold(data_dir):
    rows = read_pandas(data_dir, "houses").dropna()
    rows = rows[
        rows[list(houses.FLAGS)].isin(["yes", "no"]).all(axis=1)
        & rows.stories.isin(houses.STORIES)
    ]
    indicators = {
        f"stories_{level}": 1.0 * (rows.stories == level) for level in houses.STORIES
    }
    return rows.assign(
        **{flag: 1.0 * (rows[flag] == "yes") for flag in houses.FLAGS}, **indicators
    ).sort_values("house_id")


def residuals(rows, target, regressors):
    design = rows[list(regressors)].to_numpy(float)
    return (
        rows[target].to_numpy()
        - design @ np.linalg.lstsq(design, rows[target], rcond=None)[0]
    )


def vif_history(rows):
    remaining = sorted(houses.CANDIDATE_REGRESSORS)
    history = []
    while not history or max(history[-1].values()) > 10:
        others = {
            name: [other for other in remaining if other != name] for name in remaining
        }
        history.append(
            {
                name: np.sum(rows[name] ** 2.0)
                / np.sum(residuals(rows, name, others[name]) ** 2)
                for name in remaining
            }
        )
        remaining.remove(max(remaining, key=history[-1].get))
    return history


def read_numeric_lines(data_dir, path_prefix, pattern):
    lines = read_pandas(data_dir, "file_lines")
    lines = lines[lines.file_name.str.startswith(path_prefix) & (lines.line_no > 1)]
    lines = lines[
        [
            bool(re.fullmatch(pattern.replace("N", r"[+-]?[0-9]+(\.[0-9]+)?"), text))
            for text in lines.line_text
        ]
    ]
    return (
        lines.line_no.to_numpy(),
        np.array([text.split(",") for text in lines.line_text], float).T,
    )


def test_regression_report_overwrites_output_on_rerun(spark, data_dir, tmp_path):
    grades.grade_regression_report(spark, data_dir, str(tmp_path))
    result_df = grades.grade_regression_report(spark, data_dir, str(tmp_path))
    rows = frame(result_df, "record_id")
    pd.testing.assert_frame_equal(
        frame(
            read_delimited(spark, tmp_path / "predictions", result_df.schema),
            "record_id",
        ),
        rows,
        check_exact=True,
    )
    assert spark.read.json(str(tmp_path / "fit.json")).first().r2 == pytest.approx(
        rows.ssr.sum() / rows.sst.sum()
    )


def test_polynomial_fits(spark, data_dir, graded):
    actual = frame(grades.grade_polynomial_fits(spark, data_dir), "degree")
    assert actual.degree.tolist() == [1, 2, 3, 4, 5]
    for row in actual.itertuples():
        expected = np.polyfit(graded.hours_studied, graded.test_grade, row.degree)
        mse = np.mean(
            (np.polyval(expected, graded.hours_studied) - graded.test_grade) ** 2
        )
        assert_allclose(row.coefficients, expected[::-1], rtol=1e-7)
        assert_allclose(
            [row.grade_at_6, row.rmse, row.r2],
            [
                np.polyval(expected, 6),
                mse**0.5,
                1 - mse / graded.test_grade.var(ddof=0),
            ],
        )


def test_ridge_and_lasso_satisfy_optimality_conditions(spark, data_dir, graded):
    lasso, ridge = frame(
        grades.grade_ridge_lasso(spark, data_dir), "method"
    ).itertuples()
    features = (graded.hours_studied / graded.hours_studied.abs().max()).to_numpy()[
        :, None
    ] ** np.arange(1, 50)
    is_train = (graded.record_id % 10 >= 2).to_numpy()
    neg_gradients = {}
    for fit in (lasso, ridge):
        errors = graded.test_grade.to_numpy() - fit.intercept - features @ fit.weights
        neg_gradients[fit.method] = errors[is_train] @ features[is_train]
        assert errors[is_train].mean() == pytest.approx(0, abs=1e-8)
        assert_allclose(
            [fit.train_mae, fit.test_rmse],
            [np.abs(errors[is_train]).mean(), np.mean(errors[~is_train] ** 2) ** 0.5],
        )
    assert_allclose(neg_gradients["ridge"], 0.001 * ridge.weights, atol=1e-5)
    assert np.abs(neg_gradients["lasso"]).max() / is_train.sum() <= 0.001 * (1 + 1e-6)
    assert_allclose(
        neg_gradients["lasso"] * lasso.weights / is_train.sum(),
        0.001 * np.abs(lasso.weights),
        rtol=1e-6,
    )
    assert lasso.objective == pytest.approx(
        lasso.train_rmse**2 / 2 + 0.001 * np.abs(lasso.weights).sum()
    )


def x_log_ratio(x, y):
    return x * np.log(np.where(x > 0, x / y, 1))


# Per family: valid-target filter, inverse link, inverse link derivative divided by the variance, and unit deviance.
GLM_DEFINITIONS = {
    "gaussian": (
        "test_grade == test_grade",
        lambda eta: eta,
        lambda mu: 1,
        lambda y, mu: (y - mu) ** 2,
    ),
    "binomial": (
        "passed in (0, 1)",
        logistic,
        lambda mu: 1,
        lambda y, mu: -2 * np.log(1 - abs(y - mu)),
    ),
    "poisson": (
        "test_grade >= 0",
        np.exp,
        lambda mu: 1,
        lambda y, mu: 2 * (x_log_ratio(y, mu) - y + mu),
    ),
    "negative_binomial": (
        "test_grade >= 0",
        np.exp,
        lambda mu: 1 / (1 + mu),
        lambda y, mu: 2 * (x_log_ratio(y, mu) - x_log_ratio(y + 1, mu + 1)),
    ),
    "gamma": (
        "test_grade > 0",
        np.exp,
        lambda mu: 1 / mu,
        lambda y, mu: 2 * (y / mu - 1 - np.log(y / mu)),
    ),
    "inverse_gaussian": (
        "test_grade > 0",
        np.exp,
        lambda mu: mu**-2,
        lambda y, mu: (y - mu) ** 2 / (y * mu**2),
    ),
}


def test_glm_families_satisfy_score_equations(spark, data_dir, records):
    actual = frame(grades.grade_glm_families(spark, data_dir), "family")
    assert set(actual.family) == set(GLM_DEFINITIONS)
    for fit in actual.itertuples():
        target_filter, inverse_link, weight, deviance = GLM_DEFINITIONS[fit.family]
        rows = records.query(target_filter)
        y = rows[target_filter.split()[0]]
        mean = inverse_link(fit.intercept + fit.slope * rows.hours_studied)
        scores = ((y - mean) * weight(mean)).to_numpy()
        assert_allclose(
            scores @ add_intercept_column(rows.hours_studied) / np.abs(scores).sum(),
            0,
            atol=1e-7,
        )
        assert (fit.row_count, fit.deviance) == (
            len(rows),
            pytest.approx(deviance(y, mean).sum()),
        )


def test_pass_logistic_regression(spark, data_dir, records):
    rows = records[records.passed.isin([0, 1])]
    actual = frame(grades.pass_logistic_regression(spark, data_dir), "c_value")
    assert actual.c_value.tolist() == [1, 10, 100, 1000]
    for fit in actual.itertuples():
        intercept, slope = fit_logistic(
            rows[["hours_studied"]].to_numpy(), rows.passed.to_numpy(), fit.c_value
        )
        p = logistic(intercept + slope * rows.hours_studied)
        assert_allclose(
            fit[2:],
            [
                intercept,
                slope,
                math.exp(slope),
                np.mean((p > 0.5) == rows.passed),
                auc(rows.passed, p),
            ],
        )


def test_vif_elimination(spark, data_dir, sold):
    actual = frame(
        houses.house_vif_elimination(spark, data_dir), "round_no", "variable"
    )
    expected = vif_history(sold)
    assert actual.variable.tolist() == [name for step in expected for name in step]
    assert_allclose(actual.vif, [vif for step in expected for vif in step.values()])
    assert actual[actual.dropped].variable.tolist() == [
        max(step, key=step.get) for step in expected[:-1]
    ]


def test_partial_regression(spark, data_dir, sold):
    actual = frame(
        houses.house_partial_regression(spark, data_dir), "variable", "house_id"
    )
    assert actual.variable.nunique() == 10
    for name, points in actual.groupby("variable"):
        others = [other for other in houses.REGRESSORS if other != name]
        assert_allclose(
            points.price_residual, residuals(sold, "price", others), atol=1e-5
        )
        assert_allclose(
            points.variable_residual, residuals(sold, name, others), atol=1e-7
        )


def test_curve_fit_matches_reference_gradient_descent(spark, data_dir, tmp_path):
    _, (x, y) = read_numeric_lines(data_dir, "curves/", "N,N")
    p1, p2 = 1.0, 0.2
    for _ in range(3_000):
        errors = p1 * np.sin(p2 * x) + p2 * np.cos(p1 * x) - y
        jacobian = np.sin(p2 * x) - p2 * x * np.sin(p1 * x), p1 * x * np.cos(
            p2 * x
        ) + np.cos(p1 * x)
        p1, p2 = np.array([p1, p2]) - 0.05 * np.mean(errors * jacobian, axis=1)
    actual = shapes.nonlinear_curve_fit(spark, data_dir, str(tmp_path)).first()
    assert_allclose(actual, [len(x), p1, p2, errors @ errors])
    assert_allclose(
        np.sort(pd.read_parquet(tmp_path / "fitted_curve").x), np.linspace(-2, 3, 100)
    )


def test_ring_polynomial_logistic(spark, data_dir, tmp_path):
    line_no, (x1, x2, labels) = read_numeric_lines(data_dir, "rings/", "N,N,[01]")
    features = np.column_stack(
        [x1 ** (i - j) * x2**j for i in range(1, 7) for j in range(i + 1)]
    )
    splits = {"train": line_no % 10 >= 3, "test": line_no % 10 < 3}
    actual = frame(
        shapes.ring_polynomial_logistic(spark, data_dir, str(tmp_path)),
        "c_value",
        "split",
    )
    assert len(actual) == 6
    for row in actual.itertuples():
        margins = add_intercept_column(features) @ fit_logistic(
            features[splits["train"]], labels[splits["train"]], float(row.c_value)
        )
        signed_margins = (margins * (2 * labels - 1))[splits[row.split]]
        assert_allclose(
            row[3:],
            [
                len(signed_margins),
                np.mean(signed_margins > 0),
                np.logaddexp(0, -signed_margins).mean(),
            ],
        )
    assert len(pd.read_parquet(tmp_path / "decision_values")) == 3 * 100 * 100
