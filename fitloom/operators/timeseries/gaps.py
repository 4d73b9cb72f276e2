"""Stationary ARMA models fitted by exact Gaussian likelihood to monthly series, without imputing missing months first.

The Kalman filter turns a series into independent innovations. When these are divided by their standard deviations and
multiplied by the geometric mean of those deviations, minimising their sum of squares is equivalent to maximising the
likelihood (Ansley 1979). The least-squares optimiser in `arima` can therefore fit hundreds of series at once here too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.timeseries.arima import (
    ArimaOrder,
    constrain_parameters,
    minimise,
    batch_by_length,
)
from fitloom.operators.timeseries.kalman import StateSpace
from fitloom.operators.timeseries.series import apply_per_series

Z_95 = 1.96

# The likelihood has several local maxima, so the optimiser starts from a persistent series, white noise and a slow
# cycle. Each starting point is given as unconstrained partial autocorrelations for the AR and MA parts.
_INITIAL_PARAMETERS = (
    ((1.5, 0, 0), (0, 0)),
    ((0, 0, 0), (0, 0)),
    ((1.8, -1.8, 1.0), (1.2, -0.7)),
)
_ESTIMATE_SCHEMA = (
    "months_on int, mean double, ar array<double>, ma array<double>, sigma2 double, log_likelihood double, "
    "log_estimate double, std_error double"
)


@dataclass(frozen=True, eq=False)
class ExactFit:
    """A fitted ARMA model with innovation variance `sigma2` and its exact log-likelihood."""

    mean: float
    ar: np.ndarray
    ma: np.ndarray
    sigma2: float
    log_likelihood: float


def _pad_series(series: Sequence[np.ndarray], fill_value: float) -> np.ndarray:
    padded = np.full((max(map(len, series)), len(series)), fill_value)
    for column, values in enumerate(series):
        padded[: len(values), column] = values
    return padded


def _scaled_errors(
    order: ArimaOrder, params: np.ndarray, values: np.ndarray, time_deltas: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return scaled innovations with shape (observation, trial, series), and the geometric mean innovation variance."""
    ar, ma, mean = constrain_parameters(order, params)
    is_observed = ~np.isnan(values)[:, None]
    errors, variances = StateSpace.of(ar, ma).innovations(
        np.nan_to_num(values)[:, None] - mean, time_deltas
    )
    geomean_var = np.exp(
        (np.log(variances) * is_observed).sum(axis=0) / is_observed.sum(axis=0)
    )
    return errors * np.sqrt(geomean_var / variances) * is_observed, geomean_var


def fit_exact_likelihood(
    order: ArimaOrder, series: Sequence[np.ndarray], times: Sequence[np.ndarray]
) -> Iterator[ExactFit]:
    """Fit one model per series. Each series must be non-constant and observed at increasing integer `times`."""
    centres, scales = (
        np.array(list(map(moment, series))) for moment in (np.mean, np.std)
    )
    values = (_pad_series(series, np.nan) - centres) / scales
    time_deltas = _pad_series(
        [np.diff(obs_times, prepend=obs_times[0] - 1) for obs_times in times], 1
    )
    candidates = np.zeros((order.size, len(_INITIAL_PARAMETERS), len(series)))
    for start, (ar_init, ma_init) in enumerate(_INITIAL_PARAMETERS):
        candidates[: order.ar, start][: len(ar_init)] = np.array(ar_init)[
            : order.ar, None
        ]
        candidates[order.ar : -1, start][: len(ma_init)] = np.array(ma_init)[
            : order.ma, None
        ]

    def compute_residuals(trials: np.ndarray, active: np.ndarray) -> np.ndarray:
        return _scaled_errors(
            order,
            trials,
            values[:, active % len(series)],
            time_deltas[:, active % len(series)],
        )[0]

    sse = minimise(compute_residuals, candidates.reshape(order.size, -1)).reshape(
        len(_INITIAL_PARAMETERS), -1
    )
    best_params = candidates[:, sse.argmin(axis=0), np.arange(len(series))]
    ar, ma, mean = constrain_parameters(order, best_params)
    errors, geomean_var = _scaled_errors(
        order, best_params[:, None], values, time_deltas
    )
    for i, num_obs in enumerate(map(len, series)):
        variance = scales[i] ** 2 * (errors[:, 0, i] ** 2).sum() / num_obs
        log_lik = -num_obs / 2 * (math.log(2 * math.pi * variance) + 1)
        yield ExactFit(
            centres[i] + scales[i] * mean[i],
            ar[:, i],
            ma[:, i],
            variance / geomean_var[0, i],
            log_lik,
        )


def _estimate_gaps(
    order: ArimaOrder,
    ahead: int,
    series: Sequence[np.ndarray],
    times: Sequence[np.ndarray],
) -> Iterator[list[dict[str, Any]]]:
    """Yield `_ESTIMATE_SCHEMA` rows for the unobserved months of each series. Each series' `times` must start at 0."""
    fits = list(fit_exact_likelihood(order, series, times))
    deviations = np.full(
        (max(obs_times[-1] for obs_times in times) + 1 + ahead, len(series)), np.nan
    )
    for i, fit in enumerate(fits):
        deviations[times[i], i] = series[i] - fit.mean
    models = StateSpace.of(
        np.transpose([fit.ar for fit in fits]), np.transpose([fit.ma for fit in fits])
    )
    means, variances = models.smooth(deviations)
    for i, fit in enumerate(fits):
        missing = np.flatnonzero(np.isnan(deviations[: times[i][-1] + 1 + ahead, i]))
        estimates = zip(
            missing,
            fit.mean + means[missing, i],
            np.sqrt(fit.sigma2 * variances[missing, i]),
            strict=True,
        )
        yield [
            vars(fit) | {"months_on": t, "log_estimate": mean, "std_error": error}
            for t, mean, error in estimates
        ]


def gap_intervals(
    log_series: DataFrame, order: ArimaOrder, ahead: int, min_length: int = 48
) -> DataFrame:
    """Estimate each series' missing months and the `ahead` months after its end, with 95% intervals in original units.

    Each estimate uses the observations both before and after it. Constant series and series with fewer than
    `min_length` observations produce no rows.
    """
    if order.differences:
        raise ValueError("Gaps are estimated with a stationary model.")

    def estimate_all(
        series: Sequence[np.ndarray], times: Sequence[np.ndarray]
    ) -> list[list[dict[str, Any]]]:
        rows = {}
        spans = {
            i: int(times[i][-1])
            for i, values in enumerate(series)
            if np.ptp(values) > 0
        }
        for batch in batch_by_length(spans):
            batch_inputs = [series[i] for i in batch], [times[i] for i in batch]
            rows.update(
                zip(batch, _estimate_gaps(order, ahead, *batch_inputs), strict=True)
            )
        return [rows.get(i, []) for i in range(len(series))]

    derived = {
        "month_start": F.add_months(F.col("months")[0], F.col("months_on")),
        "lower_units": F.exp(F.col("log_estimate") - Z_95 * F.col("std_error")),
        "upper_units": F.exp(F.col("log_estimate") + Z_95 * F.col("std_error")),
    }
    estimates = apply_per_series(
        log_series, estimate_all, _ESTIMATE_SCHEMA, min_length, derived, with_times=True
    ).drop("months_on")
    return estimates.select(
        "series_id", "month_start", *estimates.drop("series_id", "month_start").columns
    )
