"""Non-linear least squares by the Levenberg-Marquardt method, with the normal equations summed over the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.linalg.blocks import Block, Blocks

Curve = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""A model function that maps x values and parameters to y values."""


@dataclass(frozen=True, eq=False)
class CurveFit:
    """Fitted parameters and the residual sum of squares. Both are None if there are fewer points than parameters."""

    point_count: int
    parameters: np.ndarray | None = None
    squared_error: float | None = None


def _linearise(
    curve: Curve, parameters: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    x = block["x"]
    step_sizes = 1e-6 * (1 + np.abs(parameters))
    jacobian = np.array(
        [
            curve(x, parameters + delta) - curve(x, parameters - delta)
            for delta in np.diag(step_sizes)
        ]
    )
    jacobian /= 2 * step_sizes[:, None]
    residuals = block["y"] - curve(x, parameters)
    return float(residuals @ residuals), jacobian @ residuals, jacobian @ jacobian.T


def fit_curve(
    points: DataFrame,
    curve: Curve,
    start: Sequence[float],
    tolerance: float = 1e-9,
    max_passes: int = 200,
) -> CurveFit:
    """Fit `curve` to (id, x, y) rows, finding a local minimum of the squared error from the initial guess `start`."""
    parameters = np.array(start, dtype=float)
    damping = 1e-2
    with Blocks.of(points.select("id", "x", "y")) as blocks:
        if blocks.row_count < len(parameters):
            return CurveFit(blocks.row_count)
        squared_error, neg_gradient, hessian = blocks.reduce(
            partial(_linearise, curve, parameters)
        )
        for _ in range(max_passes):
            step = np.linalg.lstsq(
                hessian + damping * np.diag(np.diag(hessian)), neg_gradient, rcond=None
            )[0]
            if np.all(np.abs(step) <= tolerance * (1 + np.abs(parameters))):
                break
            trial = blocks.reduce(partial(_linearise, curve, parameters + step))
            if trial[0] <= squared_error * (1 + 1e-14):
                parameters = parameters + step
                squared_error, neg_gradient, hessian = trial
                damping = damping / 10
            else:
                damping = max(damping * 10, 1e-2)
        return CurveFit(blocks.row_count, parameters, squared_error)
