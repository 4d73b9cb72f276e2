"""ARIMA models fitted by conditional Gaussian likelihood.

Each task fits hundreds of series at once as the columns of one matrix. Coefficients are parameterised by partial
autocorrelations (Jones, 1980), so every candidate is stationary and invertible and no series can make a fit diverge.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.timeseries.series import apply_per_series

_AR_BOUND, _MA_BOUND = 0.999, 0.97
_DAMPING_FACTORS = np.array([0.1, 1.0, 30.0])
_FINITE_DIFFERENCE_STEP = 1e-6
_MAX_ITERATIONS = 60
_CHUNK_VALUES = 1 << 14


class ArimaOrder(NamedTuple):
    """The autoregressive, differencing and moving-average orders (p, d, q). Only undifferenced models have a mean."""

    ar: int
    differences: int
    ma: int

    def __str__(self) -> str:
        return ",".join(map(str, self))

    @property
    def size(self) -> int:
        """The number of parameters, excluding the variance."""
        return self.ar + self.ma + (self.differences == 0)


@dataclass(frozen=True, eq=False)
class ArimaFit:
    """A fitted model and its one-step-ahead errors. Pre-sample values are set to the mean and pre-sample errors to 0."""

    order: ArimaOrder
    mean: float
    ar: np.ndarray
    ma: np.ndarray
    errors: np.ndarray

    def measures(self) -> dict[str, float]:
        """Return the log-likelihood, AIC, BIC, MAE, RMSE and Durbin-Watson statistic (2 if all errors are zero)."""
        num_obs = len(self.errors)
        sse = self.errors @ self.errors
        num_params = self.order.size + 1
        log_likelihood = (
            -num_obs / 2 * (math.log(2 * math.pi * max(sse / num_obs, 1e-30)) + 1)
        )
        return {
            "log_likelihood": log_likelihood,
            "aic": 2 * num_params - 2 * log_likelihood,
            "bic": num_params * math.log(num_obs) - 2 * log_likelihood,
            "mae": np.abs(self.errors).mean(),
            "rmse": math.sqrt(sse / num_obs),
            "durbin_watson": np.sum(np.diff(self.errors) ** 2) / sse if sse else 2.0,
        }

    def forecast(self, values: np.ndarray, steps: int) -> np.ndarray:
        """Forecast the next `steps` values of the series that the model was fitted to."""
        deviations = np.concatenate(
            [np.diff(values, self.order.differences) - self.mean, np.zeros(steps)]
        )
        errors = np.concatenate([self.errors, np.zeros(steps)])
        for t in range(len(self.errors), len(errors)):
            ar_term = self.ar[::-1] @ deviations[t - len(self.ar) : t]
            deviations[t] = ar_term + self.ma[::-1] @ errors[t - len(self.ma) : t]
        forecasts = deviations[-steps:] + self.mean
        for level in reversed(range(self.order.differences)):
            forecasts = np.diff(values, level)[-1] + np.cumsum(forecasts)
        return forecasts


def _stationary_coefficients(params: np.ndarray, bound: float) -> np.ndarray:
    """Transform unconstrained parameters, along the first axis, into stationary autoregressive coefficients."""
    coefficients = params[:0]
    for pacf in bound * np.tanh(params):
        coefficients = np.concatenate(
            [coefficients - pacf * coefficients[::-1], pacf[None]]
        )
    return coefficients


def constrain_parameters(
    order: ArimaOrder, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transform unconstrained parameters into the AR coefficients, MA coefficients and mean."""
    ar, ma, mean = np.split(params, [order.ar, order.ar + order.ma])
    return (
        _stationary_coefficients(ar, _AR_BOUND),
        -_stationary_coefficients(ma, _MA_BOUND),
        mean.sum(axis=0),
    )


def _one_step_errors(
    order: ArimaOrder, params: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return one-step-ahead errors with shape (time, trial, series).

    `params` has shape (parameter, trial, series), and `values` is NaN-padded.
    """
    ar, ma, mean = constrain_parameters(order, params)
    deviations = values[:, None] - mean
    errors = deviations.copy()
    for lag, coefficient in enumerate(ar, 1):
        errors[lag:] -= coefficient * deviations[:-lag]
    for t in range(1, len(errors)):
        for lag, coefficient in enumerate(ma[:t], 1):
            errors[t] -= coefficient * errors[t - lag]
    return np.where(np.isnan(values)[:, None], 0.0, errors)


def minimise(
    residual_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Optimise each column of `params` in place with Levenberg-Marquardt and return the sums of squared errors.

    `residual_fn` takes parameters with shape (parameter, trial, column) and the indices of those columns, and returns
    errors with shape (observation, trial, column).
    """
    num_params, num_columns = params.shape
    sse = np.zeros(num_columns)
    damping = np.ones(num_columns)
    active = np.arange(num_columns)
    perturbations = np.hstack(
        [np.zeros((num_params, 1)), _FINITE_DIFFERENCE_STEP * np.eye(num_params)]
    )[:, :, None]
    for _ in range(_MAX_ITERATIONS):
        errors = residual_fn(params[:, None, active] + perturbations, active).transpose(
            2, 1, 0
        )
        residuals = errors[:, :1]
        jacobian = (errors[:, 1:] - errors[:, :1]) / _FINITE_DIFFERENCE_STEP
        dampings = _DAMPING_FACTORS[:, None] * damping[active]
        damped_hessian = jacobian @ jacobian.transpose(0, 2, 1) + dampings[
            :, :, None, None
        ] * np.eye(num_params)
        steps = np.linalg.solve(
            damped_hessian, -(jacobian * residuals).sum(axis=2, keepdims=True)
        )[..., 0]
        trials = params[:, None, active] + np.clip(steps, -1, 1).transpose(2, 0, 1)

        current_sse = (residuals[:, 0] ** 2).sum(axis=1)
        trial_sse = (residual_fn(trials, active) ** 2).sum(axis=0)
        best = trial_sse.argmin(axis=0)
        columns = np.arange(len(active))
        gain = current_sse - trial_sse[best, columns]
        params[:, active] = np.where(
            gain > 0, trials[:, best, columns], params[:, active]
        )
        sse[active] = current_sse - np.maximum(gain, 0)
        damping[active] = np.where(
            gain > 0, np.maximum(dampings[best, columns], 1e-6), 1e3 * damping[active]
        )
        active = active[
            np.where(gain > 0, gain > 1e-6 * current_sse, damping[active] < 1e6)
        ]
        if not len(active):
            break
    return sse


def _fit_batch(order: ArimaOrder, series: Sequence[np.ndarray]) -> Iterator[ArimaFit]:
    series = [np.diff(values, order.differences) for values in series]
    centres = [
        np.median(values) if order.differences == 0 else 0.0 for values in series
    ]
    scales = [
        np.sqrt(np.mean((values - centre) ** 2))
        for values, centre in zip(series, centres, strict=True)
    ]
    padded = np.full((max(map(len, series)), len(series)), np.nan)
    for column, values in enumerate(series):
        padded[: len(values), column] = (values - centres[column]) / (
            scales[column] or 1.0
        )

    # The likelihood has several local maxima: start from white noise and from a persistent series; keep the better fit.
    candidates = np.zeros((order.size, 2, len(series)))
    candidates[:1, 1] = 1.5
    tiled = np.tile(padded, 2)
    flat_params = candidates.reshape(order.size, -1)
    sse = minimise(
        lambda trials, active: _one_step_errors(order, trials, tiled[:, active]),
        flat_params,
    ).reshape(2, -1)
    best_params = candidates[:, sse.argmin(axis=0), np.arange(len(series))]
    ar, ma, mean = constrain_parameters(order, best_params)
    errors = _one_step_errors(order, best_params[:, None], padded)[:, 0]
    for i, values in enumerate(series):
        yield ArimaFit(
            order,
            centres[i] + scales[i] * mean[i],
            ar[:, i],
            ma[:, i],
            scales[i] * errors[: len(values), i],
        )


def batch_by_length(lengths: Mapping[int, int]) -> Iterator[list[int]]:
    """Yield bounded batches of series indices, bucketed by length so that one long series does not pad all the rest."""
    for bits, bucket in itertools.groupby(
        sorted(lengths, key=lengths.get), key=lambda i: lengths[i].bit_length()
    ):
        while batch := list(itertools.islice(bucket, max(_CHUNK_VALUES >> bits, 1))):
            yield batch


def fit_all(order: ArimaOrder, series: Sequence[np.ndarray]) -> list[ArimaFit]:
    """Fit one model per series and return the fits in input order."""
    fits = {}
    for batch in batch_by_length(dict(enumerate(map(len, series)))):
        fits.update(
            zip(batch, _fit_batch(order, [series[i] for i in batch]), strict=True)
        )
    return [fits[i] for i in range(len(series))]


def compare_orders(
    log_series: DataFrame, orders: Sequence[ArimaOrder], min_length: int = 48
) -> DataFrame:
    """Fit every order to each non-constant log series. `chosen` marks the lowest AIC; ties go to the first order."""

    def compare_batch(series: Sequence[np.ndarray]) -> Iterator[list[dict[str, Any]]]:
        for values, *fits in zip(
            series, *(fit_all(order, series) for order in orders), strict=True
        ):
            rows = [{"model": str(fit.order), **fit.measures()} for fit in fits]
            best = min(rows, key=lambda row: row["aic"])
            yield (
                [{**row, "chosen": row is best} for row in rows]
                if np.ptp(values)
                else []
            )

    metrics_schema = "log_likelihood double, aic double, bic double, mae double, rmse double, durbin_watson double"
    return apply_per_series(
        log_series,
        compare_batch,
        f"model string, {metrics_schema}, chosen boolean",
        min_length,
    )


def forecast_series(
    log_series: DataFrame, order: ArimaOrder, steps: int, min_length: int = 48
) -> DataFrame:
    """Forecast the next `steps` months of each log series, including the fitted `mean`, `ar` and `ma` coefficients."""

    def forecast_batch(series: Sequence[np.ndarray]) -> Iterator[list[dict[str, Any]]]:
        for values, fit in zip(series, fit_all(order, series), strict=True):
            model = {"mean": fit.mean, "ar": fit.ar, "ma": fit.ma}
            yield [
                {"step": step, "log_forecast": value, **model}
                for step, value in enumerate(fit.forecast(values, steps), 1)
            ]

    schema = (
        "step int, mean double, ar array<double>, ma array<double>, log_forecast double"
    )
    derived = {
        "month_start": F.add_months(F.element_at("months", -1), "step"),
        "forecast": F.exp("log_forecast"),
    }
    return apply_per_series(log_series, forecast_batch, schema, min_length, derived)


def predict_in_sample(
    log_series: DataFrame, order: ArimaOrder, min_length: int = 48
) -> DataFrame:
    """Return each month of each log series with its one-step-ahead prediction and the fitted `mean`, `ar` and `ma`."""

    def predict_batch(series: Sequence[np.ndarray]) -> Iterator[list[dict[str, Any]]]:
        for values, fit in zip(series, fit_all(order, series), strict=True):
            model = {"mean": fit.mean, "ar": fit.ar, "ma": fit.ma}
            yield [
                {"place": t, "log_units": values[t], "residual": error, **model}
                for t, error in enumerate(fit.errors, order.differences)
            ]

    schema = "place int, log_units double, mean double, ar array<double>, ma array<double>, residual double"
    derived = {
        "month_start": F.get("months", "place"),
        "predicted": F.col("log_units") - F.col("residual"),
    }
    return apply_per_series(
        log_series, predict_batch, schema, min_length, derived
    ).drop("place")
