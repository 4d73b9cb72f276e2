"""Ordinary least squares, ridge and lasso. All except simple linear regression are solved from a `Factor` alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import weighted_sum
from fitloom.operators.features.polynomial import powers
from fitloom.operators.linalg.factor import CONSTANT, RANK_TOLERANCE, Factor, factorize
from fitloom.operators.linear.model import LinearModel
from fitloom.operators.stats.student import two_sided_p
from fitloom.operators.validation.metrics import regression_errors


def fit_line(df: DataFrame, x: str, y: str) -> LinearModel:
    """Fit a simple linear regression in a single aggregation.

    The slope is 0 if x is constant. Both the slope and the intercept are 0 for empty input.
    """
    slope = F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(0.0)
    coefficients = df.agg(F.zeroifnull(F.avg(y) - slope * F.avg(x)), slope).first()
    return LinearModel.from_coefficients(np.array(coefficients))


def line_report(df: DataFrame, x: str, y: str) -> DataFrame:
    """Summarise a simple linear regression in one row: `row_count`, `intercept`, `slope`, `r2`, `mae` and `rmse`."""
    model = fit_line(df, x, y)
    return df.agg(
        F.count("*").alias("row_count"),
        F.first(F.lit(model.intercept)).alias("intercept"),
        F.first(F.lit(float(model.weights[0]))).alias("slope"),
        *regression_errors(y, model.of([x])),
    )


@dataclass(frozen=True, eq=False)
class Regression:
    """A least-squares fit. It has an intercept only if `CONSTANT` is among its regressors.

    `whitening` is a matrix W such that W'W is the inverse of X'X, used to compute standard errors and leverages.
    """

    regressors: tuple[str, ...]
    coefficients: np.ndarray
    whitening: np.ndarray
    squared_error: float
    total_squares: float
    row_count: int

    @property
    def is_determined(self) -> bool:
        """Whether the regressors are linearly independent."""
        return len(self.whitening) == len(self.regressors)

    @property
    def degrees_of_freedom(self) -> int:
        """The residual degrees of freedom: the row count minus the rank of the design matrix."""
        return self.row_count - len(self.whitening)

    @property
    def rmse(self) -> float:
        """The root mean squared error on the training data."""
        return float(np.sqrt(self.squared_error / max(self.row_count, 1)))

    @property
    def r2(self) -> float | None:
        """The coefficient of determination (R squared), uncentred if the model has no intercept."""
        return (
            1 - self.squared_error / self.total_squares if self.total_squares else None
        )

    @property
    def adjusted_r2(self) -> float | None:
        """R squared, adjusted for the number of regressors."""
        if self.r2 is None or self.degrees_of_freedom <= 0:
            return None
        return (
            1
            - (1 - self.r2)
            * (self.row_count - (CONSTANT in self.regressors))
            / self.degrees_of_freedom
        )

    def significance(
        self,
    ) -> dict[str, tuple[float | None, float | None, float | None]]:
        """Return each regressor's standard error, t-statistic and two-sided p-value, with None where undefined."""
        variance = (
            self.squared_error / self.degrees_of_freedom
            if self.degrees_of_freedom > 0
            else 0.0
        )
        std_errors = np.sqrt(variance) * np.linalg.norm(self.whitening, axis=0)
        return {
            name: (
                (se, coef / se, two_sided_p(coef / se, self.degrees_of_freedom))
                if se
                else (None,) * 3
            )
            for name, coef, se in zip(
                self.regressors,
                self.coefficients.tolist(),
                std_errors.tolist(),
                strict=True,
            )
        }

    def inputs(self) -> list[Column]:
        """Return the regressors as column expressions."""
        return [
            F.lit(1.0) if name == CONSTANT else F.col(name) for name in self.regressors
        ]

    def predicted(self) -> Column:
        """Return a column expression for the fitted value."""
        return weighted_sum(self.inputs(), self.coefficients)


def fit_regression(
    factor: Factor, target: str, regressors: Sequence[str]
) -> Regression:
    """Regress `target` on `regressors`. If they are linearly dependent, return the solution of minimum scaled norm."""
    design, y = factor[regressors], factor[target]
    column_norms = np.linalg.norm(design, axis=0)
    column_norms[column_norms == 0] = 1.0
    u, singular_values, vt = np.linalg.svd(design / column_norms, full_matrices=False)
    is_nonzero = singular_values > RANK_TOLERANCE
    whitening = vt[is_nonzero] / singular_values[is_nonzero, None] / column_norms
    projected_y = u[:, is_nonzero].T @ y
    residual = y - u[:, is_nonzero] @ projected_y
    deviations = factor.centred([target]) if CONSTANT in regressors else y
    sums_of_squares = float(residual @ residual), float(np.sum(deviations**2))
    return Regression(
        tuple(regressors),
        whitening.T @ projected_y,
        whitening,
        *sums_of_squares,
        factor.row_count,
    )


def polynomial_fits(
    df: DataFrame, x: str, y: str, max_degree: int
) -> list[tuple[np.polynomial.Polynomial, Regression]]:
    """Fit polynomials of degree 1 to `max_degree`, reusing a single factorisation.

    The degree is capped at one less than the number of distinct x values.
    """
    degree = df.select(x).distinct().limit(max_degree + 1).count() - 1
    if degree < 1:
        return []
    x_min, x_max = df.agg(F.min(x), F.max(x)).first()
    terms = powers((2 * F.col(x) - (x_min + x_max)) / (x_max - x_min), degree)
    factor = factorize(df, {**terms, y: y})
    fits = [
        fit_regression(factor, y, [CONSTANT, *list(terms)[:term_count]])
        for term_count in range(1, degree + 1)
    ]
    return [
        (np.polynomial.Polynomial(fit.coefficients, domain=(x_min, x_max)), fit)
        for fit in fits
    ]


def ridge(
    factor: Factor, target: str, regressors: Sequence[str], alpha: float
) -> tuple[LinearModel, float]:
    """Minimise SSE + alpha * (sum of squared weights), returning the model and the objective value."""
    design = factor.centred(regressors)
    y = factor.centred([target])[:, 0]
    u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
    weights = vt.T @ (singular_values / (singular_values**2 + alpha) * (u.T @ y))
    objective = np.sum((y - design @ weights) ** 2) + alpha * weights @ weights
    return _with_intercept(factor, target, regressors, weights), float(objective)


def lasso(
    factor: Factor, target: str, regressors: Sequence[str], alpha: float
) -> tuple[LinearModel, float]:
    """Minimise SSE / (2n) + alpha * (sum of absolute weights), returning the model and the objective value."""
    design = factor.centred(regressors)
    y = factor.centred([target])[:, 0]
    row_count = max(factor.row_count, 1)
    weights = solve_l1(design, y, alpha * row_count)
    objective = (
        np.sum((y - design @ weights) ** 2) / (2 * row_count)
        + alpha * np.abs(weights).sum()
    )
    return _with_intercept(factor, target, regressors, weights), float(objective)


def _with_intercept(
    factor: Factor, target: str, regressors: Sequence[str], weights: np.ndarray
) -> LinearModel:
    return LinearModel(
        float(factor.means([target])[0] - factor.means(regressors) @ weights), weights
    )


def solve_l1(design: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise |y - design w|^2 / 2 + penalty * |w|_1 by an active-set method (Osborne et al., 2000).

    This reaches the exact optimum even for nearly collinear columns, where coordinate descent takes millions of sweeps.
    """
    width = design.shape[1]
    # Add a negligible ridge penalty so that every active-set subproblem is non-singular.
    design = np.vstack(
        [design, 1e-10 * (np.linalg.norm(design) or 1.0) * np.eye(width)]
    )
    y = np.concatenate([y, np.zeros(width)])
    weights = np.zeros(width)
    signs = np.zeros(width)
    is_sign_feasible = True
    for _ in range(200 * width):
        if is_sign_feasible:
            neg_gradient = np.where(signs == 0, design.T @ (y - design @ weights), 0.0)
            entering_index = np.argmax(np.abs(neg_gradient))
            if abs(neg_gradient[entering_index]) <= penalty * (1 + 1e-8):
                break
            signs[entering_index] = np.sign(neg_gradient[entering_index])
        active = np.flatnonzero(signs)
        q, r = np.linalg.qr(design[:, active])
        candidate = np.linalg.solve(
            r, q.T @ y - penalty * np.linalg.solve(r.T, signs[active])
        )
        sign_flips = candidate * signs[active] < 0
        is_sign_feasible = not sign_flips.any()
        step_sizes = np.divide(
            weights[active],
            weights[active] - candidate,
            out=np.ones(len(active)),
            where=sign_flips,
        )
        weights[active] += step_sizes.min(initial=1.0) * (candidate - weights[active])
        if not is_sign_feasible:
            leaving_index = active[np.argmin(step_sizes)]
            weights[leaving_index] = signs[leaving_index] = 0.0
    return weights
