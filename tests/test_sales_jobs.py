"""Test the time series jobs against reference formulas for each series."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitloom.operators.timeseries.stationarity import dickey_fuller_p
from fitloom.plans import sales
from fitloom.plans.catalog import sql_equivalents
from tests.support import frame, run_sql


@pytest.fixture(scope="module")
def prepared(data_dir):
    return (
        run_sql(data_dir, sql_equivalents()["sales_series_prepare"])
        .to_pandas()
        .sort_values(["series_id", "month_start"])
    )


@pytest.fixture(scope="module")
def series(prepared):
    return {
        series_id: rows.log_units.to_numpy()
        for series_id, rows in prepared.groupby("series_id")
    }


def lag_regression(z, lags, n_obs):
    diffs = np.diff(z)
    times = np.arange(len(diffs) - n_obs, len(diffs))
    design = np.column_stack(
        [np.ones(n_obs), z[times], *[diffs[times - lag] for lag in range(1, lags + 1)]]
    )
    if (
        np.linalg.matrix_rank(np.column_stack([design, diffs[times]]), rtol=1e-11)
        <= lags + 2
    ):
        return np.nan, np.nan
    coefficients, (rss,) = np.linalg.lstsq(design, diffs[times], rcond=None)[:2]
    variance = rss / (n_obs - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
    return n_obs * math.log(rss / n_obs) + 2 * lags, coefficients[1] / math.sqrt(
        variance
    )


def test_stationarity(spark, data_dir, series):
    actual = frame(
        sales.sales_stationarity_test(spark, data_dir), "series_id", "variant"
    )
    assert actual.series_id[::2].tolist() == [
        series_id for series_id, y in series.items() if len(y) >= 24 and np.ptp(y)
    ]
    for row in actual.itertuples():
        z = np.diff(series[row.series_id], int(row.variant == "log_diff"))
        max_lag = math.ceil(12 * (len(z) / 100) ** 0.25)
        aic_values = [
            lag_regression(z, lags, len(z) - 1 - max_lag)[0]
            for lags in range(max_lag + 1)
        ]
        if np.isnan(aic_values).any():
            assert np.isnan(row.statistic)
            continue
        lags = int(np.argmin(aic_values))
        n_obs = len(z) - 1 - lags
        assert_allclose(
            [row.used_lag, row.observations, row.statistic],
            [lags, n_obs, lag_regression(z, lags, n_obs)[1]],
            rtol=1e-6,
        )
        assert row.stationary == (
            row.statistic
            < -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3
        )


def test_autocorrelation(spark, data_dir, series):
    actual = frame(sales.sales_autocorrelation(spark, data_dir), "series_id", "lag")
    assert actual.series_id[::20].tolist() == [
        series_id
        for series_id, y in series.items()
        if len(y) > 21 and np.diff(y).var() > 1e-14
    ]
    for series_id, rows in actual.groupby("series_id"):
        centered = np.diff(series[series_id]) - np.diff(series[series_id]).mean()
        acf = np.correlate(centered, centered, "full")[len(centered) - 1 :] / (
            centered @ centered
        )
        toeplitz = acf[np.abs(np.subtract.outer(range(20), range(20)))]
        assert_allclose(rows.acf, acf[1:21], atol=1e-12)
        assert_allclose(
            rows.pacf,
            [
                np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
                for k in range(1, 21)
            ],
            atol=1e-9,
        )
        assert_allclose(rows.bound, 1.96 / math.sqrt(len(centered)))


def test_arima_selection(spark, data_dir, series):
    actual = frame(sales.sales_arima_selection(spark, data_dir), "series_id", "model")
    assert actual.series_id[::3].tolist() == [
        series_id for series_id, y in series.items() if len(y) >= 48 and np.ptp(y)
    ]
    model_inputs = [
        np.diff(series[row.series_id], int(row.model[2])) for row in actual.itertuples()
    ]
    n_params = actual.model.map({"2,0,2": 6, "3,0,2": 7, "3,1,2": 6})
    assert_allclose(actual.aic, 2 * n_params - 2 * actual.log_likelihood)
    assert_allclose(
        actual.bic,
        n_params * np.log(list(map(len, model_inputs))) - 2 * actual.log_likelihood,
    )
    assert (
        actual[actual.chosen].index.tolist()
        == actual.groupby("series_id").aic.idxmin().tolist()
    )
    assert np.mean(actual.rmse <= list(map(np.std, model_inputs))) >= 0.98
    assert np.isfinite(actual.select_dtypes(float)).all(axis=None)


def test_forecasts_match_reported_model(spark, data_dir, prepared, series):
    actual = frame(sales.sales_arima_forecast(spark, data_dir), "series_id", "step")
    assert actual.series_id[::12].tolist() == [
        series_id for series_id, y in series.items() if len(y) >= 48
    ]
    last_months = prepared.groupby("series_id").month_start.max()
    for series_id, rows in actual.groupby("series_id"):
        model, y = rows.iloc[0], series[series_id]
        history, errors = [0.0] * 3, [0.0] * 2
        for observed in [*(y - model["mean"]), *[None] * 12]:
            predicted = model.ar @ history[:-4:-1] + model.ma @ errors[:-3:-1]
            history.append(predicted if observed is None else observed)
            errors.append(history[-1] - predicted)
        assert_allclose(rows.forecast, np.exp(model["mean"] + np.array(history[-12:])))
        assert np.abs(np.roots([1, *-model.ar])).max() < 1
        assert np.mean(np.square(errors[2:-12])) <= y.var() + 1e-20
        assert rows.month_start.tolist() == list(
            pd.date_range(last_months[series_id], periods=13, freq="MS").date[1:]
        )


def test_p_values_match_published_critical_values_and_determine_differencing_order(
    spark, data_dir
):
    statistics = (-19, -3.43035, -2.86154, -2.56677, 3)
    assert_allclose(
        list(map(dickey_fuller_p, statistics)), [0, 0.01, 0.05, 0.1, 1], rtol=0.01
    )
    assert dickey_fuller_p(-1.61) == pytest.approx(dickey_fuller_p(-1.6099), abs=1e-3)
    adf_results = frame(
        sales.sales_stationarity_test(spark, data_dir), "series_id", "variant"
    )
    p_log, p_diff = (
        adf_results.statistic.map(dickey_fuller_p, na_action="ignore")
        .to_numpy()
        .reshape(-1, 2)
        .T
    )
    diff_orders = np.select([p_log < 0.05, p_diff < 0.05], [0, 1], np.nan)
    actual = frame(sales.sales_differencing_order(spark, data_dir), "series_id")
    assert_allclose(
        actual.astype(float),
        np.column_stack([adf_results.series_id[::2], p_log, p_diff, diff_orders]),
    )


def test_residuals_match_reported_model(spark, data_dir, prepared):
    actual = frame(
        sales.sales_arima_residuals(spark, data_dir), "series_id", "month_start"
    )
    eligible_rows = prepared.groupby("series_id").filter(lambda rows: len(rows) >= 48)
    assert actual.month_start.tolist() == eligible_rows.month_start.tolist()
    assert_allclose(
        actual.predicted + actual.residual, eligible_rows.log_units, atol=1e-12
    )
    outperforms_ar1 = []
    for _, rows in actual.groupby("series_id"):
        model, y = rows.iloc[0], rows.log_units.to_numpy()
        ar_terms = np.convolve(y - model["mean"], [0, *model.ar])
        ma_terms = np.convolve(rows.residual, [0, *model.ma])
        assert_allclose(
            rows.predicted,
            model["mean"] + ar_terms[: len(y)] + ma_terms[: len(y)],
            atol=1e-9,
        )
        if np.ptp(y):
            ar1_rss = (
                np.polyfit(y[:-1], y[1:], 1, full=True)[1][0] + (y[0] - y.mean()) ** 2
            )
            outperforms_ar1.append(rows.residual @ rows.residual < ar1_rss)
    assert np.mean(outperforms_ar1) >= 0.8
