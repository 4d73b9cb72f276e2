"""Nearest codebook entry assignment across k-means iterations, accelerated with norm-of-sum bounds.

Each point stores an upper bound on the distance to its assigned entry and a lower bound on the distance to all other
entries, along with the iteration in which each bound was computed. A distance can change by at most the entry's
displacement since that iteration. Standard bounds accumulate the drift of every iteration. Norm-of-sum bounds instead
use the codebook history to compute the net displacement, which is never larger and is smaller whenever the entry has
changed direction (Newling and Fleuret 2016).

Points and entries are integer vectors and distances are exact. A point is skipped only if its entry is strictly
nearest, so the result matches an exhaustive search in every iteration, including ties.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BOUNDS = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "f4"),
        ("upper_round", "u2"),
        ("lower", "f4"),
        ("lower_round", "u2"),
    ]
)

_MARGIN = 1 + 1e-6
"""Safety factor that covers the relative error of a single-precision distance."""

_VALUES_PER_BATCH = 1 << 20


def to_integer_array(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the narrowest dtype that fits, or to Python ints if sums of squares could overflow."""
    max_abs = int(np.abs(values).max(initial=0))
    if values.shape[-1] * (2 * max_abs) ** 2 < 1 << 63:
        return values.astype(np.min_scalar_type(-max_abs - 1))
    return np.frompyfunc(int, 1, 1)(values)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact squared distances along the last axis of two `to_integer_array` results, with broadcasting."""
    differences = np.subtract(left, right, dtype=np.result_type(left, right, np.int64))
    return np.einsum("...i,...i->...", differences, differences)


def _to_distances(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances.astype(float))


def scan(points: np.ndarray, codebook: np.ndarray, round_no: int = 0) -> np.ndarray:
    """Compute BOUNDS by comparing each point with every entry. Ties resolve to the lowest entry index."""
    bounds = np.zeros(len(points), BOUNDS)
    bounds["upper_round"] = bounds["lower_round"] = round_no
    batch_size = 1 + _VALUES_PER_BATCH // (1 + codebook.size)
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ):
        sq_distances = squared_distances(points[rows, None], codebook)
        distances = np.sort(
            np.column_stack(
                [_to_distances(sq_distances), np.full(len(sq_distances), np.inf)]
            ),
            axis=1,
        )
        bounds["entry"][rows] = sq_distances.argmin(axis=1)
        bounds["upper"][rows] = _as_upper_bound(distances[:, 0])
        bounds["lower"][rows] = distances[:, 1].clip(max=np.finfo("f4").max)
    return bounds


def _as_upper_bound(distances: np.ndarray) -> np.ndarray:
    return np.where(distances < np.finfo("f4").max, distances, np.inf)


def reassign(
    points: np.ndarray, bounds: np.ndarray, history: Sequence[np.ndarray]
) -> tuple[np.ndarray, int]:
    """Return updated BOUNDS for the latest codebook in `history` and the number of points that were rescanned."""
    codebook = history[-1]
    round_no = len(history) - 1
    bounds = bounds.copy()
    off_diagonal = ~np.eye(len(codebook), dtype=bool)
    assignments = bounds["entry"].copy()
    displacements = np.array(
        [
            _to_distances(squared_distances(past_codebook, codebook))
            for past_codebook in history
        ]
    )
    max_other_displacements = (displacements[:, None] * off_diagonal).max(axis=2)
    # A point within half the distance from its entry to the nearest other entry cannot be closer to any other entry.
    safe_radii = (
        _to_distances(squared_distances(codebook[:, None], codebook)).min(
            axis=1, where=off_diagonal, initial=np.inf
        )
        / 2
    )

    lower_bounds = (
        bounds["lower"] / _MARGIN
        - max_other_displacements[bounds["lower_round"], assignments] * _MARGIN
    )
    thresholds = np.maximum(lower_bounds, safe_radii[assignments]) / _MARGIN
    candidates = np.flatnonzero(
        bounds["upper"] + displacements[bounds["upper_round"], assignments]
        >= thresholds
    )
    assigned_distances = _to_distances(
        squared_distances(points[candidates], codebook[assignments[candidates]])
    )
    bounds["upper"][candidates], bounds["upper_round"][candidates] = (
        _as_upper_bound(assigned_distances),
        round_no,
    )

    candidates = candidates[assigned_distances >= thresholds[candidates]]
    bounds[candidates] = scan(points[candidates], codebook, round_no)
    return bounds, len(candidates)
