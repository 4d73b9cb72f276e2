"""Candidate split thresholds for trees. Each feature value is replaced by its bin index."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.linalg.blocks import Block, Blocks
from fitloom.operators.validation.examples import (
    EXAMPLE_COLUMNS,
    TEST_FOLD,
    training_mask,
)

NO_CUT = (1 << 31) - 1
"""Sentinel cut index above every bin, so all rows go left."""

MAX_VALUES = 1 << 22
"""Maximum distinct values per feature without quantile binning, because the thresholds are sent to every task."""

_SUMMARY_POINTS = 4_096

_Summary = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Bins:
    """Ascending upper bin edges (`tops`) per feature: the split thresholds, then the largest training value.

    A value is at most threshold c if and only if its code is at most c. NaN has the code after the last bin.
    """

    tops: list[np.ndarray]

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.tops)

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins of each feature."""
        return np.array(list(map(len, self.tops)), int)

    @property
    def count(self) -> int:
        """The maximum number of bins of any feature."""
        return int(self.sizes.max(initial=1))

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Encode a feature matrix as bin codes, using the smallest dtype that fits."""
        codes = [
            np.searchsorted(edges[:-1], values) + np.isnan(values)
            for edges, values in zip(self.tops, features.T, strict=True)
        ]
        return np.column_stack(codes).astype(np.min_scalar_type(self.count))

    def values_of(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Return the threshold for each (feature, cut) pair, or NaN for `NO_CUT`."""
        offsets = np.cumsum([0, *self.sizes])
        return np.concatenate([*self.tops, [np.nan]])[
            np.where(cuts == NO_CUT, -1, offsets[features] + cuts)
        ]


def _compress_summary(
    values: np.ndarray, weights: np.ndarray, max_size: int | None
) -> _Summary:
    """Return the distinct values, or at most `max_size` of them, each with the total weight since the previous one.

    The minimum is always kept separate, however rare it is, because it may be a sentinel for missing values.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    if max_size is None and len(distinct) > MAX_VALUES:
        raise ValueError(
            f"A feature has over {MAX_VALUES} distinct values. Set max_bins to cut it at its quantiles."
        )
    if max_size is not None and len(distinct) > max_size:
        indices = np.union1d(
            [0, 1],
            np.searchsorted(
                cum_weights,
                cum_weights[-1] * (np.arange(1, max_size - 1) / (max_size - 2)),
            ),
        )
        distinct = distinct[indices]
        cum_weights = cum_weights[indices]
    return distinct, np.diff(cum_weights, prepend=0)


def _summarise_block(points: int | None, block: Block) -> list[_Summary]:
    non_missing = (
        values[~np.isnan(values)]
        for values in block["features"][training_mask(block, TEST_FOLD)].T
    )
    return [
        _compress_summary(values, np.ones(len(values)), points)
        for values in non_missing
    ]


def _merge_summaries(
    points: int | None, left: list[_Summary], right: list[_Summary]
) -> list[_Summary]:
    return [
        _compress_summary(*np.hstack(pair), points)
        for pair in zip(left, right, strict=True)
    ]


def _bin_upper_edges(summary: _Summary, max_bins: int | None) -> np.ndarray:
    values = summary[0]
    end_indices = np.searchsorted(values, _compress_summary(*summary, max_bins)[0][:-1])
    return np.append(
        (values[end_indices] + values[end_indices + 1]) / 2,
        values[-1] if len(values) else 0.0,
    )


@contextmanager
def binned(
    examples: DataFrame, max_bins: int | None = None, min_rows: int = 2_000
) -> Iterator[tuple[Blocks, Bins]]:
    """Yield the examples as blocks with `codes` in place of `features`, along with the bins.

    Each distinct training value gets a bin. A feature with more than `max_bins` of them is binned by quantile.
    """
    with Blocks.of(examples.select(*EXAMPLE_COLUMNS), min_rows) as blocks:
        points = max_bins and max(max_bins, _SUMMARY_POINTS)
        summaries = blocks.reduce(
            partial(_summarise_block, points), partial(_merge_summaries, points)
        )
        bins = Bins(
            [_bin_upper_edges(summary, max_bins) for summary in summaries or []]
        )

        def encode(block: Block) -> Block:
            return {name: block[name] for name in ("id", "label", "fold")} | {
                "codes": bins.encode(block["features"])
            }

        blocks.update(encode)
        yield blocks, bins
