"""Tests for exact likelihoods and smoothed estimates against the dense Gaussian formulas."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.operators.timeseries.arima import ArimaOrder
from fitloom.operators.timeseries.gaps import fit_exact_likelihood
from fitloom.plans.catalog import sql_equivalents
from fitloom.plans.sales import sales_gap_intervals
from tests.support import frame, run_sql, write_table

SALES_SCHEMA = "series_id bigint, sales_month string, units bigint, reported_at bigint"


def autocovariances(ar, ma, num_lags):
    """Compute ARMA autocovariances for unit-variance innovations: solve for the first lags, then extend recursively."""
    ma_coefs, psi_weights = np.append(1, ma), []
    for lag, ma_coef in enumerate(ma_coefs):
        psi_weights.append(ma_coef + np.dot(ar[:lag], psi_weights[::-1][: len(ar)]))
    size = max(len(ar), len(ma)) + 1
    lhs = np.eye(size)
    for lag, ar_index in np.ndindex(size, len(ar)):
        lhs[lag, abs(lag - ar_index - 1)] -= ar[ar_index]
    rhs = [
        np.dot(ma_coefs[lag:], psi_weights[: len(ma_coefs[lag:])])
        for lag in range(size)
    ]
    autocov = list(np.linalg.solve(lhs, rhs))
    while len(autocov) < num_lags:
        autocov.append(np.dot(ar, autocov[: -len(ar) - 1 : -1]))
    return np.array(autocov)


def log_density(deviations, covariance):
    return (
        -(
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + deviations @ np.linalg.solve(covariance, deviations)
        )
        / 2
    )


def best_ar1_log_density(values, times):
    def profile_log_likelihood(coefficient):
        decay = np.append(0, coefficient ** np.diff(times))
        variances = 1 - decay**2
        innovations = values - decay * np.roll(values, 1)
        mean_coefs = 1 - decay
        errors = (
            innovations
            - mean_coefs
            * (mean_coefs * innovations / variances).sum()
            / (mean_coefs**2 / variances).sum()
        )
        return (
            -(
                len(values) * (np.log(2 * np.pi * np.mean(errors**2 / variances)) + 1)
                + np.log(variances).sum()
            )
            / 2
        )

    return max(map(profile_log_likelihood, np.tanh(np.linspace(-4, 4, 400))))


def check_against_dense_formulas(actual, data_dir):
    """Validate the estimates and return each series' log-likelihood gain over its best AR(1) fit."""
    prepared = run_sql(data_dir, sql_equivalents()["sales_series_prepare"]).to_pandas()
    gains = []
    eligible = prepared.groupby("series_id").filter(
        lambda series: len(series) >= 48 and series.log_units.nunique() > 1
    )
    assert set(actual.series_id) == set(eligible.series_id)
    for series_id, series in eligible.sort_values("month_start").groupby("series_id"):
        rows = actual[actual.series_id == series_id]
        model = rows.iloc[0]
        values = series.log_units.to_numpy()
        observed, missing = (
            np.array(list(df.month_start), "datetime64[M]").astype(int)
            for df in (series, rows)
        )
        assert missing.tolist() == sorted(
            set(range(observed[0], observed[-1] + 13)) - set(observed)
        )
        autocov = model.sigma2 * autocovariances(
            model.ar, model.ma, missing[-1] - observed[0] + 1
        )
        observed_cov, cross_cov = (
            autocov[np.abs(times[:, None] - observed)] for times in (observed, missing)
        )
        assert model.log_likelihood == pytest.approx(
            log_density(values - model["mean"], observed_cov), abs=1e-6
        )
        weights = cross_cov @ np.linalg.inv(observed_cov)
        assert_allclose(
            rows.log_estimate,
            model["mean"] + weights @ (values - model["mean"]),
            rtol=1e-7,
        )
        assert_allclose(
            rows.std_error**2, autocov[0] - (weights * cross_cov).sum(axis=1), rtol=1e-6
        )
        gains.append(model.log_likelihood - best_ar1_log_density(values, observed))
    assert_allclose(
        np.log(actual.lower_units), actual.log_estimate - 1.96 * actual.std_error
    )
    assert_allclose(
        np.log(actual.upper_units), actual.log_estimate + 1.96 * actual.std_error
    )
    return np.array(gains)


def test_sales_gap_intervals_match_dense_formulas(spark, data_dir):
    actual = frame(sales_gap_intervals(spark, data_dir), "series_id", "month_start")
    assert (check_against_dense_formulas(actual, data_dir) >= 1).mean() >= 0.85


def test_fills_200_year_gap_and_skips_short_or_constant_series(spark, tmp_path):
    months = [f"{2016 + offset // 12}-{1 + offset % 12:02}" for offset in range(60)]
    units = np.random.default_rng(0).integers(50, 150, 60).tolist()
    rows = [
        (1, *pair, 0) for pair in zip(["1816-01", *months[1:]], units, strict=True)
    ] + [(1, months[9], None, 1)]
    rows += [(2, month, 7, 0) for month in months] + [
        (3, months[i], units[i], 0) for i in range(47)
    ]
    input_dir = write_table(tmp_path, "monthly_sales", SALES_SCHEMA, rows)
    actual = frame(sales_gap_intervals(spark, input_dir), "series_id", "month_start")
    assert len(actual) == 2_400 + 1 + 12
    check_against_dense_formulas(actual, input_dir)


def test_recovers_known_coefficients_with_half_of_values_missing():
    rng, values = np.random.default_rng(1), [0.0]
    for innovation in rng.normal(0, 2, 1_500):
        values.append(0.8 * values[-1] + innovation)
    times = np.flatnonzero(rng.random(len(values)) < 0.5)
    (fit,) = fit_exact_likelihood(
        ArimaOrder(1, 0, 0), [10 + np.array(values)[times]], [times]
    )
    assert (fit.mean, fit.ar[0], fit.sigma2) == pytest.approx((10, 0.8, 4), rel=0.1)
