"""Vectorised Kalman filter and smoother for stationary ARMA processes with unit-variance innovations.

The first state element is the series' deviation from its mean (Harvey 1989). Arrays have the state axes first,
followed by any number of batch axes for models and series.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij...,jk...->ik...", left, right)


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("ij...,j...->i...", matrix, vector)


def _sandwich_product(outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
    return _matmul(_matmul(outer, inner), outer.swapaxes(0, 1))


def _matrix_power(matrix: np.ndarray, exponent: int) -> np.ndarray:
    if exponent == 1:
        return matrix
    even_power = _matrix_power(_matmul(matrix, matrix), exponent // 2)
    return _matmul(even_power, matrix) if exponent % 2 else even_power


@dataclass(frozen=True, eq=False)
class StateSpace:
    """A state-space model: `transition` matrix, process noise covariance (`shock`) and `stationary` covariance."""

    transition: np.ndarray
    shock: np.ndarray
    stationary: np.ndarray

    @classmethod
    def of(cls, ar: np.ndarray, ma: np.ndarray) -> StateSpace:
        """Build the model from AR and MA coefficients, indexed by lag on the first axis. Both use a positive sign."""
        state_dim = max(len(ar), len(ma) + 1)
        batch_shape = ar.shape[1:]
        transition = np.zeros((state_dim, state_dim, *batch_shape))
        loadings = np.zeros((state_dim, *batch_shape))
        transition[: len(ar), 0] = ar
        transition[np.arange(state_dim - 1), np.arange(1, state_dim)] = 1
        loadings[0], loadings[1 : len(ma) + 1] = 1, ma
        noise_cov = loadings[:, None] * loadings
        kron = np.einsum("ij...,kl...->...ikjl", transition, transition).reshape(
            *batch_shape, state_dim**2, state_dim**2
        )
        flat_noise_cov = np.moveaxis(
            noise_cov.reshape(state_dim**2, *batch_shape), 0, -1
        )[..., None]
        solution = np.linalg.solve(np.eye(state_dim**2) - kron, flat_noise_cov)[..., 0]
        return cls(
            transition,
            noise_cov,
            np.ascontiguousarray(np.moveaxis(solution, -1, 0)).reshape(noise_cov.shape),
        )

    def innovations(
        self, deviations: np.ndarray, time_deltas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each observation's prediction error and the variance of that error.

        `time_deltas` holds the steps since the previous observation, by observation and series. The filter tracks the
        stationary covariance minus the state covariance. This only decays during a gap, so any gap takes one update.
        """
        unique_deltas, delta_indices = np.unique(time_deltas, return_inverse=True)
        powers = [_matrix_power(self.transition, delta) for delta in unique_deltas]
        state = np.zeros(self.shock.shape[1:])
        cov_reduction = np.zeros(self.shock.shape)
        errors, variances = np.empty((2, *deviations.shape))
        for t, indices in enumerate(delta_indices):
            transition = powers[0]
            for index in set(indices[indices > 0]):
                transition = np.where(indices == index, powers[index], transition)
            state = _matvec(transition, state)
            cov_reduction = _sandwich_product(transition, cov_reduction)
            cross_cov = self.stationary[0] - cov_reduction[0]
            errors[t], variances[t] = deviations[t] - state[0], np.maximum(
                cross_cov[0], 1
            )
            gain = cross_cov / variances[t]
            state += gain * errors[t]
            cov_reduction += gain[:, None] * cross_cov
        return errors, variances

    def smooth(self, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed mean and variance at every step, treating NaN as missing (de Jong 1989)."""
        state = np.zeros(self.shock.shape[1:])
        covariance = self.stationary
        steps = []
        for value in deviations:
            precision = ~np.isnan(value) / covariance[0, 0]
            error = np.nan_to_num(value - state[0])
            gain = _matvec(self.transition, covariance[0]) * precision
            error_transition = self.transition.copy()
            error_transition[:, 0] -= gain
            steps.append(
                (
                    state[0],
                    covariance[0],
                    precision,
                    error,
                    error_transition.swapaxes(0, 1),
                )
            )
            state = _matvec(self.transition, state) + gain * error
            covariance = _sandwich_product(error_transition, covariance) + self.shock

        score = np.zeros(state.shape)
        information = np.zeros(covariance.shape)
        moments = []
        for predicted, cross_cov, precision, error, backward_transition in reversed(
            steps
        ):
            score = _matvec(backward_transition, score)
            information = _sandwich_product(backward_transition, information)
            score[0] += precision * error
            information[0, 0] += precision
            explained_variance = (cross_cov * _matvec(information, cross_cov)).sum(
                axis=0
            )
            moments.append(
                (
                    predicted + (cross_cov * score).sum(axis=0),
                    cross_cov[0] - explained_variance,
                )
            )
        return tuple(np.swapaxes(moments[::-1], 0, 1))
