"""Feature selection and regression diagnostics. The input is factorised only once, regardless of the number of fits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import choose
from fitloom.operators.linalg.blocks import numpy_udf
from fitloom.operators.linalg.factor import RANK_TOLERANCE, Factor, factorize
from fitloom.operators.linear.least_squares import Regression, fit_regression
from fitloom.operators.stats.student import critical_value


class VifRecord(NamedTuple):
    """A variable's variance inflation factor (VIF) at one elimination step. `vif` is None if it is infinite."""

    step: int
    variable: str
    vif: float | None
    dropped: bool


def _without(names: Sequence[str], excluded: str) -> list[str]:
    return [name for name in names if name != excluded]


def variance_inflation(
    factor: Factor, variable: str, regressors: Sequence[str]
) -> float | None:
    """Return the VIF of `variable` (total / residual sum of squares), or None if `regressors` explain it fully."""
    fit = fit_regression(factor, variable, regressors)
    return (
        fit.total_squares / fit.squared_error
        if fit.squared_error > RANK_TOLERANCE**2 * fit.total_squares
        else None
    )


def eliminate_collinear(
    factor: Factor, variables: Sequence[str], max_vif: float = 10.0
) -> list[VifRecord]:
    """Repeatedly drop the variable with the highest VIF until none exceeds `max_vif`, breaking ties alphabetically."""
    remaining, history = sorted(variables), []
    for step in range(1, len(variables) + 1):
        vifs = {
            name: variance_inflation(factor, name, _without(remaining, name))
            for name in remaining
        }
        rounded_vifs = {
            name: float(f"{vif or math.inf:.10g}") for name, vif in vifs.items()
        }
        candidate = max(remaining, key=rounded_vifs.__getitem__)
        dropped = candidate if rounded_vifs[candidate] > max_vif else None
        history += [
            VifRecord(step, name, vif, name == dropped) for name, vif in vifs.items()
        ]
        if dropped is None:
            break
        remaining.remove(dropped)
    return history


def insignificant_regressors(fit: Regression, alpha: float = 0.05) -> dict[str, float]:
    """Return the p-values that exceed the significance level `alpha`, keyed by regressor."""
    return {
        name: p
        for name, (_, _, p) in fit.significance().items()
        if p is not None and p > alpha
    }


def with_residual_diagnostics(
    df: DataFrame, target: str, regressors: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Add `fitted`, `residual`, `leverage`, the externally `studentized` residual and a Bonferroni test, `is_outlier`.

    The test uses a single precomputed critical value, so the per-row work is plain arithmetic. The result is empty if
    the regressors are linearly dependent or there are too few rows to estimate the leave-one-out error.
    """
    fit = fit_regression(factorize(df, [*regressors, target]), target, regressors)
    dof = fit.degrees_of_freedom - 1
    is_testable = fit.is_determined and dof > 0
    threshold = critical_value(alpha / fit.row_count, dof) if is_testable else math.inf

    whitening = fit.whitening.T
    leverage = numpy_udf(lambda rows: ((rows @ whitening) ** 2).sum(axis=1), "double")(
        F.array(*fit.inputs())
    )
    fitted_df = df.filter(F.lit(is_testable)).withColumns(
        {"fitted": fit.predicted(), "leverage": leverage}
    )
    residual = F.col(target) - F.col("fitted")
    variance_ratio = 1 - F.col("leverage")
    leave_one_out_sse = fit.squared_error - F.try_divide(
        residual * residual, variance_ratio
    )
    noise_floor = max(
        RANK_TOLERANCE * fit.squared_error, RANK_TOLERANCE**2 * fit.total_squares
    )
    is_defined = (variance_ratio > RANK_TOLERANCE) & (leave_one_out_sse > noise_floor)
    studentized = F.when(
        is_defined,
        F.try_divide(
            residual, F.sqrt(leave_one_out_sse / max(dof, 1) * variance_ratio)
        ),
    )
    is_outlier = F.coalesce(F.abs(studentized) > threshold, F.lit(False))
    return fitted_df.withColumns(
        {"residual": residual, "studentized": studentized, "is_outlier": is_outlier}
    )


def partial_residuals(
    df: DataFrame, key: str, target: str, regressors: Sequence[str]
) -> DataFrame:
    """Compute the points of added-variable plots, one per input row and regressor (`variable`).

    Each point holds the residuals from regressing that variable and the target on the other regressors. The result is
    empty if the regressors are linearly dependent.
    """
    factor = factorize(df, [*regressors, target])
    fit = fit_regression(factor, target, regressors)
    residual_weights = [
        np.insert(
            -fit_regression(factor, name, _without(regressors, name)).coefficients,
            index,
            1.0,
        ).tolist()
        for index, name in enumerate(regressors)
    ]
    residuals_df = df.filter(F.lit(fit.is_determined)).withColumn(
        "_residual", F.col(target) - fit.predicted()
    )
    exploded_df = residuals_df.select(
        "*", F.posexplode(F.lit(residual_weights)).alias("_position", "_weights")
    )
    variable_residual = sum(
        F.col(name) * F.get("_weights", index) for index, name in enumerate(regressors)
    )
    coefficient = choose("_position", fit.coefficients.tolist())
    # The target's residual on the other regressors is the full-model residual plus this one's unique contribution.
    return exploded_df.withColumn("variable_residual", variable_residual).select(
        key,
        choose("_position", regressors).alias("variable"),
        (F.col("_residual") + coefficient * F.col("variable_residual")).alias(
            "target_residual"
        ),
        "variable_residual",
    )
