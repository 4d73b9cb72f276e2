"""Stationarity tests and autocorrelation functions for time series."""

from __future__ import annotations

import math
from functools import partial
from typing import Any

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fitloom.operators.timeseries.series import apply_per_series

# The 5% critical value of the Dickey-Fuller test with a constant, as a polynomial in 1 / T (MacKinnon, 2010).
CRITICAL_VALUE_TERMS = (-2.86154, -2.8903, -4.234, -40.04)

# Polynomials that map the test statistic to the normal quantile of its p-value, for the left tail and elsewhere;
# the cutoff between them, and the bounds beyond which p is 0 or 1 (MacKinnon, 1994).
TAIL_TERMS = (2.1659, 1.4412, 0.038269)
BODY_TERMS = (1.7339, 0.93202, -0.12745, -0.010368)
TAIL_END = -1.61
LEAST_STATISTIC = -18.83
GREATEST_STATISTIC = 2.74

_NEGLIGIBLE_P = 1e-12
_DEGENERACY_TOLERANCE = 1e-10


def _lag_regression(values: np.ndarray, lags: int) -> tuple[np.ndarray, int] | None:
    """Return the QR factor R of (1, lagged level, `lags` lagged differences, difference) and the observation count.

    Regressions with fewer lags are nested in R. Return None if any of them is singular or fits perfectly.
    """
    diffs = sliding_window_view(np.diff(values), lags + 1)
    matrix = np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, :-1][:, ::-1], diffs[:, -1]]
    )
    r_factor = np.linalg.qr(matrix, mode="r")
    is_full_rank = len(matrix) >= matrix.shape[1] and np.all(
        np.abs(np.diag(r_factor))
        > _DEGENERACY_TOLERANCE * np.linalg.norm(matrix, axis=0)
    )
    return (r_factor, len(matrix)) if is_full_rank else None


def dickey_fuller(values: np.ndarray) -> dict[str, Any]:
    """Run the augmented Dickey-Fuller test with the lag order chosen by AIC. Return an empty dict if undefined."""
    max_lag_fit = _lag_regression(values, math.ceil(12 * (len(values) / 100) ** 0.25))
    if max_lag_fit is None:
        return {}
    r_factor, num_obs = max_lag_fit
    rss_by_lag = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(np.argmin(num_obs * np.log(rss_by_lag) + 2 * np.arange(len(rss_by_lag))))
    best_fit = _lag_regression(values, lags)
    if best_fit is None:
        return {}

    r_factor, num_obs = best_fit
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    standard_error = (
        abs(r_factor[-1, -1])
        / math.sqrt(num_obs - lags - 2)
        * np.linalg.norm(level_row)
    )
    statistic = float(level_row @ r_factor[:-1, -1] / standard_error)
    critical_value = sum(
        term / num_obs**power for power, term in enumerate(CRITICAL_VALUE_TERMS)
    )
    return {
        "used_lag": lags,
        "observations": num_obs,
        "statistic": statistic,
        "stationary": statistic < critical_value,
    }


def dickey_fuller_p(statistic: float) -> float:
    """Return the approximate p-value of the statistic under the unit-root null hypothesis."""
    if not LEAST_STATISTIC <= statistic <= GREATEST_STATISTIC:
        return float(statistic > 0)
    quantile = np.polynomial.polynomial.polyval(
        statistic, TAIL_TERMS if statistic <= TAIL_END else BODY_TERMS
    )
    p_value = math.erfc(-quantile / math.sqrt(2)) / 2
    return p_value if p_value >= _NEGLIGIBLE_P else 0.0


def differencing_orders(
    log_series: DataFrame, alpha: float = 0.05, min_length: int = 24
) -> DataFrame:
    """Return each non-constant log series' p-values before and after differencing, and the `differences` it needs."""

    def select_order(values: np.ndarray) -> list[dict[str, Any]]:
        tests = map(dickey_fuller, (values, np.diff(values)))
        p_values = [
            dickey_fuller_p(test["statistic"]) if test else None for test in tests
        ]
        stationary_orders = (
            order
            for order, p_value in enumerate(p_values)
            if p_value is not None and p_value < alpha
        )
        return [
            {
                "p_log": p_values[0],
                "p_diff": p_values[1],
                "differences": next(stationary_orders, None),
            }
        ] * bool(np.ptp(values))

    schema = "p_log double, p_diff double, differences int"
    return apply_per_series(log_series, partial(map, select_order), schema, min_length)


def stationarity_tests(log_series: DataFrame, min_length: int = 24) -> DataFrame:
    """Run the ADF test on every non-constant log series (`variant` 'log') and its first differences ('log_diff')."""

    def run_tests(values: np.ndarray) -> list[dict[str, Any]]:
        variants = (
            {"log": values, "log_diff": np.diff(values)} if np.ptp(values) else {}
        )
        return [
            {"variant": name, **dickey_fuller(series)}
            for name, series in variants.items()
        ]

    schema = "variant string, used_lag int, observations int, statistic double, stationary boolean"
    return apply_per_series(log_series, partial(map, run_tests), schema, min_length)


def partial_autocorrelations(acf: np.ndarray) -> list[float]:
    """Compute the PACF from autocorrelations starting at lag 1, using the Durbin-Levinson recursion."""
    coefficients, pacf = np.zeros(0), []
    for order, correlation in enumerate(acf):
        previous_acf = acf[:order]
        pacf.append(
            (correlation - coefficients @ previous_acf[::-1])
            / (1 - coefficients @ previous_acf)
        )
        coefficients = np.append(coefficients - pacf[-1] * coefficients[::-1], pacf[-1])
    return pacf


def autocorrelations(log_series: DataFrame, lags: int = 20) -> DataFrame:
    """Compute `acf` and `pacf` of each log series' first differences by `lag`, with their 95% confidence `bound`."""

    def compute_correlogram(values: np.ndarray) -> list[dict[str, Any]]:
        diffs = np.diff(values) - np.diff(values).mean()
        if diffs @ diffs <= 1e-12:
            return []
        acf = np.array([diffs[lag:] @ diffs[:-lag] for lag in range(1, lags + 1)]) / (
            diffs @ diffs
        )
        pacf = partial_autocorrelations(acf)
        bound = 1.96 / math.sqrt(len(diffs))
        return [
            {"lag": i + 1, "acf": acf[i], "pacf": pacf[i], "bound": bound}
            for i in range(lags)
        ]

    schema = "lag int, acf double, pacf double, bound double"
    return apply_per_series(
        log_series, partial(map, compute_correlogram), schema, min_length=lags + 2
    )
