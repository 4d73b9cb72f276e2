"""Generalised linear models (GLMs) fitted by maximum likelihood, with all families sharing each pass over the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import all_finite, finite_or_null
from fitloom.operators.features.scaling import FeatureStatistics
from fitloom.operators.linalg.blocks import Block, Blocks, Fit, fit_together
from fitloom.operators.linear.model import LinearModel, expit
from fitloom.operators.linear.newton import Loss, Objective, Optimum, log_loss

Z_95 = 1.959964

_NEGLIGIBLE_P = 1e-12
_PERFECT_FIT_TOLERANCE = 1e-20

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]
Curve = Callable[[np.ndarray], np.ndarray]
InformationStats = tuple[np.ndarray, float, float, float]
"""Fisher information, Pearson's chi-square, sum of squared errors and sum of squared targets at the optimum."""


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.where(values > 0, values, 1.0))


def _gaussian(margin: np.ndarray, y: np.ndarray) -> Derivatives:
    return (margin - y) ** 2 / 2, margin - y, np.ones_like(y)


def _poisson(margin: np.ndarray, y: np.ndarray) -> Derivatives:
    mean = np.exp(margin)
    return _x_log_x(y) - y * margin - y + mean, mean - y, mean


def _negative_binomial(margin: np.ndarray, y: np.ndarray) -> Derivatives:
    loss, gradient, hessian = log_loss(margin, y / (y + 1))
    return (
        (y + 1) * loss + _x_log_x(y) - _x_log_x(y + 1),
        (y + 1) * gradient,
        (y + 1) * hessian,
    )


def _gamma(margin: np.ndarray, y: np.ndarray) -> Derivatives:
    ratio = y * np.exp(-margin)
    return ratio - 1 - np.log(y) + margin, 1 - ratio, ratio


def _inverse_gaussian(margin: np.ndarray, y: np.ndarray) -> Derivatives:
    """Return the loss, gradient and expected Hessian, which replaces the observed one as the loss is not convex."""
    inverse_mean = np.exp(-margin)
    relative_error = 1 - y * inverse_mean
    return relative_error**2 / (2 * y), relative_error * inverse_mean, inverse_mean


@dataclass(frozen=True)
class Family:
    """A GLM distribution family and its link function.

    `loss` is half the unit deviance, and `accepts` identifies the targets for which it is defined. `link` maps the
    mean to the margin (linear predictor), and `mean` is the inverse link. `slope` is the derivative of the inverse
    link; both it and `variance` take the mean as input. If `is_dispersed` is set, the variance is scaled by an
    estimated dispersion parameter.
    """

    loss: Loss
    accepts: Curve
    variance: Curve
    is_dispersed: bool = False
    link: Curve = np.log
    mean: Curve = np.exp
    slope: Curve = np.positive


def _bernoulli_variance(mean: np.ndarray) -> np.ndarray:
    return mean * (1 - mean)


def _logit(mean: np.ndarray) -> np.ndarray:
    return np.log(mean) - np.log1p(-mean)


FAMILIES = {
    "gaussian": Family(
        _gaussian,
        np.isfinite,
        np.ones_like,
        True,
        np.positive,
        np.positive,
        np.ones_like,
    ),
    "binomial": Family(
        log_loss,
        lambda y: (y == 0) | (y == 1),
        _bernoulli_variance,
        False,
        _logit,
        expit,
        _bernoulli_variance,
    ),
    "poisson": Family(_poisson, lambda y: y >= 0, np.positive),
    "negative_binomial": Family(
        _negative_binomial, lambda y: y >= 0, lambda mean: mean + mean**2
    ),
    "gamma": Family(_gamma, lambda y: y > 0, np.square, is_dispersed=True),
    "inverse_gaussian": Family(
        _inverse_gaussian, lambda y: y > 0, lambda mean: mean**3, is_dispersed=True
    ),
}


class WaldTest(NamedTuple):
    """A coefficient, its two-sided test against 0, and its 95% confidence interval."""

    coefficient: float
    dispersion: float
    std_error: float
    z_value: float
    p_value: float
    ci_low: float
    ci_high: float


@dataclass(frozen=True, eq=False)
class GlmFit:
    """The result of fitting a GLM.

    `model` and `deviance` are None if the likelihood has no unique finite maximum, as with separable classes.
    `covariance` is the inverse Fisher information scaled by `dispersion`; both are None for a perfect fit.
    """

    row_count: int
    model: LinearModel | None = None
    deviance: float | None = None
    dispersion: float | None = None
    covariance: np.ndarray | None = None

    def tests(self) -> Iterator[WaldTest]:
        """Yield a Wald test per coefficient, starting with the intercept. Yield nothing if `covariance` is None."""
        if self.covariance is None:
            return
        std_errors = np.sqrt(np.diag(self.covariance))
        for coef, std_error in zip(
            [self.model.intercept, *self.model.weights], std_errors, strict=True
        ):
            p_value = math.erfc(abs(coef / std_error) / math.sqrt(2))
            interval = coef - Z_95 * std_error, coef + Z_95 * std_error
            p_value = p_value if p_value >= _NEGLIGIBLE_P else 0.0
            yield WaldTest(
                coef, self.dispersion, std_error, coef / std_error, p_value, *interval
            )


def _valid_rows(
    family: Family, target: str, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    is_valid = family.accepts(block[target])
    return block["features"][is_valid], block[target][is_valid]


def _fisher_information(
    family: Family, target: str, coefficients: np.ndarray, block: Block
) -> InformationStats:
    features, y = _valid_rows(family, target, block)
    design = np.column_stack([np.ones(len(y)), features])
    mean = family.mean(design @ coefficients)
    variance = np.maximum(family.variance(mean), 1e-300)
    information = design.T * (family.slope(mean) ** 2 / variance) @ design
    return (
        information,
        np.sum((y - mean) ** 2 / variance),
        np.sum((y - mean) ** 2),
        y @ y,
    )


def _passes(
    family: Family, target: str, width: int
) -> Fit[tuple[Optimum, InformationStats | None]]:
    design = partial(_valid_rows, family, target)
    target_sum, row_count = (
        yield lambda block: (design(block)[1].sum(), len(design(block)[1]))
    ) or (0.0, 0)
    with np.errstate(divide="ignore"):
        start = np.concatenate(
            [[family.link(np.float64(target_sum / max(row_count, 1)))], np.zeros(width)]
        )
    if not np.isfinite(start[0]):
        return Optimum(start, 0.0, row_count, is_unique=False), None
    optimum = yield from Objective(design, family.loss).minimise(start, tolerance=1e-8)
    return optimum, (
        (yield partial(_fisher_information, family, target, optimum.coefficients))
        if optimum.is_unique
        else None
    )


def fit_glms(
    df: DataFrame, key: str, features: Sequence[str], targets: Mapping[str, str]
) -> dict[str, GlmFit]:
    """Fit each family named in `targets` to its target column, using only rows with a valid target for that family."""
    target_cols = [
        finite_or_null(F.col(target).cast("double")).alias(target)
        for target in sorted(set(targets.values()))
    ]
    valid_df = df.filter(all_finite(features)).select(
        F.col(key).alias("id"), F.array(*features).alias("features"), *target_cols
    )
    scaler = FeatureStatistics.of(valid_df, "features", len(features)).standard()
    with Blocks.of(valid_df.withColumn("features", scaler.array("features"))) as blocks:
        optima = fit_together(
            blocks,
            {
                name: _passes(FAMILIES[name], targets[name], len(features))
                for name in targets
            },
        )

    to_original_units = np.diag(np.append(1, 1 / scaler.divisors))
    to_original_units[0, 1:] = -scaler.offsets / scaler.divisors

    def build_fit(
        family: Family, optimum: Optimum, stats: InformationStats | None
    ) -> GlmFit:
        if stats is None:
            return GlmFit(optimum.row_count)
        model = LinearModel.from_coefficients(to_original_units @ optimum.coefficients)
        fit = GlmFit(optimum.row_count, model, max(2 * optimum.loss, 0.0))
        information, pearson_chi2, squared_error, target_sum_squares = stats
        if (
            squared_error <= _PERFECT_FIT_TOLERANCE * target_sum_squares
            or optimum.row_count <= len(information)
        ):
            return fit
        dispersion = (
            pearson_chi2 / (optimum.row_count - len(information))
            if family.is_dispersed
            else 1.0
        )
        covariance = (
            dispersion
            * to_original_units
            @ np.linalg.inv(information)
            @ to_original_units.T
        )
        return replace(fit, dispersion=dispersion, covariance=covariance)

    return {name: build_fit(FAMILIES[name], *result) for name, result in optima.items()}
