"""Partition a feature space into cells of similar size, so that nearby points are processed in the same task.

As in range partitioning, cell boundaries are computed from a bounded sample and then used to assign all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.randomness import uniform
from fitloom.operators.frames.rows import sample_rows
from fitloom.operators.linalg.blocks import to_numpy

MAX_SAMPLE_VALUES = 1 << 24

_FLAT_DEPTH = 11
_BEAM_WIDTH = 8
_CHUNK_VALUES = 1 << 18


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two small matrices with one matrix product."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


def group_sums(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of `values` by group, returning `num_groups` rows."""
    if num_groups <= 16:
        return (group_ids == np.arange(num_groups)[:, None]).astype(
            values.dtype
        ) @ values
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def max_cell_count(num_features: int) -> int:
    """Return the maximum number of cells, a power of two, that a sample of `MAX_SAMPLE_VALUES` values supports."""
    return 1 << int(math.log2(max(MAX_SAMPLE_VALUES / (8 * max(num_features, 1)), 1)))


def plan_sample(
    points: DataFrame,
    num_points: int,
    num_cells: float,
    num_features: int,
    embed: Callable[[pa.Array], np.ndarray] = to_numpy,
    samples_per_cell: int = 24,
) -> tuple[np.ndarray, int]:
    """Return a seeded sample and the depth of a binary tree with `num_cells` leaves, capped at `max_cell_count`."""
    depth = math.ceil(math.log2(min(max(num_cells, 1), max_cell_count(num_features))))
    sample_size = min(
        samples_per_cell << depth, MAX_SAMPLE_VALUES // max(num_features, 1)
    )
    candidates = points.filter(uniform(0, "id") < 2 * sample_size / max(num_points, 1))
    features = (
        sample_rows(candidates, "id", sample_size, seed=1)
        .select("features")
        .toArrow()["features"]
        .combine_chunks()
    )
    sample = (
        embed(features).astype(np.float64)
        if len(features)
        else np.zeros((1, max(num_features, 1)))
    )
    return sample, depth


def _pad_sample(sample: np.ndarray, depth: int) -> np.ndarray:
    """Pad the sample with repeated points so that it can be halved `depth` times."""
    return np.resize(
        sample, (1, math.ceil(len(sample) / 2**depth) << depth, sample.shape[1])
    )


def _split_at_median(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Split every group of points at the median of its keys."""
    sorted_groups = np.take_along_axis(
        groups, np.argsort(keys, axis=1, kind="stable")[:, :, None], axis=1
    )
    return sorted_groups.reshape(2 * len(groups), -1, groups.shape[2])


@dataclass(frozen=True, eq=False)
class KdTreeCells:
    """The leaf cells of a k-d tree. In low dimensions a small radius overlaps few cells, so exact search is cheap.

    Node 1 is the root, and node n has children 2n and 2n + 1. A cell's ID is the node number of its leaf.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def plan(cls, sample: np.ndarray, depth: int) -> KdTreeCells:
        """Build a tree of the given `depth`, splitting each node at the median of its highest-variance feature."""
        groups = _pad_sample(sample, depth)
        axes = [np.zeros(1, int)]
        thresholds = [np.zeros(1)]
        for _ in range(depth):
            axes.append(groups.var(axis=1).argmax(axis=1))
            keys = groups[np.arange(len(groups)), :, axes[-1]]
            thresholds.append(np.median(keys, axis=1))
            groups = _split_at_median(groups, keys)
        return cls(depth, np.concatenate(axes), np.concatenate(thresholds))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def others_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) for every cell within a point's search radius, excluding its own, sorted by row."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        squared_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            far_squared_offsets = squared_offsets.copy()
            far_squared_offsets[np.arange(len(rows)), axes] = offsets**2
            in_radius = far_squared_offsets.sum(axis=1) <= squared_radius[rows]
            near_children = 2 * nodes + (offsets > 0)
            rows = np.concatenate([rows, rows[in_radius]])
            nodes = np.concatenate([near_children, near_children[in_radius] ^ 1])
            squared_offsets = np.concatenate(
                [squared_offsets, far_squared_offsets[in_radius]]
            )
        order = len(points) + np.argsort(rows[len(points) :], kind="stable")
        return rows[order], nodes[order]


@dataclass(frozen=True, eq=False)
class CentroidCells:
    """Cells defined by centroids, which adapt to the data's clusters in any number of dimensions.

    The last entry of `levels` holds the cell centroids. Each earlier level averages adjacent pairs from the next, so
    that a large set of cells can be searched top-down without computing the distance to every centroid.
    """

    levels: list[np.ndarray]

    @classmethod
    def around(cls, centroids: np.ndarray) -> CentroidCells:
        """Build cells from centroids, which must be ordered so that adjacent entries are close together."""
        levels = [centroids]
        while len(levels[0]) > 1 << _FLAT_DEPTH:
            levels.insert(0, (levels[0][::2] + levels[0][1::2]) / 2)
        return cls(levels)

    @classmethod
    def plan(
        cls, sample: np.ndarray, depth: int, refinements: int = 4
    ) -> CentroidCells:
        """Bisect the sample along its principal component `depth` times, then refine the centroids with k-means."""
        groups = _pad_sample(sample, depth)
        for _ in range(depth):
            centred = groups - groups.mean(axis=1, keepdims=True)
            projections = centred @ np.random.default_rng(0).normal(
                size=(sample.shape[1], 1)
            )
            for _ in range(4):
                projections = centred @ (centred.transpose(0, 2, 1) @ projections)
                projections /= np.abs(projections).max(axis=1, keepdims=True) + 1e-300
            groups = _split_at_median(groups, projections[:, :, 0])
        centroids = groups.mean(axis=1)
        for _ in range(refinements):
            cell_ids = cls.around(centroids).home(sample)
            sizes = np.bincount(cell_ids, minlength=len(centroids))[:, None]
            centroids = np.where(
                sizes > 0,
                group_sums(cell_ids, sample, len(centroids)) / np.maximum(sizes, 1),
                centroids,
            )
        return cls.around(centroids)

    def __len__(self) -> int:
        return len(self.levels[-1])

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell with the nearest centroid for each point."""
        return self.nearest(points, 1)[:, 0]

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the `k` cells with the nearest centroids for each point, in no particular order."""
        values_per_point = max(
            len(self.levels[0]),
            (len(self.levels) > 1) * 2 * (k + _BEAM_WIDTH) * points.shape[1],
        )
        chunks = np.array_split(
            points, 1 + len(points) * values_per_point // _CHUNK_VALUES
        )
        return np.concatenate(
            [self._descend(chunk.astype(np.float64), k) for chunk in chunks]
        )

    def _descend(self, points: np.ndarray, k: int) -> np.ndarray:
        distances = squared_distances(points, self.levels[0])
        nodes = np.broadcast_to(np.arange(distances.shape[1]), distances.shape)
        for centroids in self.levels[1:]:
            parents = np.take_along_axis(
                nodes, _smallest_indices(distances, k + _BEAM_WIDTH), axis=1
            )
            nodes = np.hstack([2 * parents, 2 * parents + 1])
            offsets = centroids.take(nodes, axis=0)
            offsets -= points[:, None]
            distances = np.einsum("ijk,ijk->ij", offsets, offsets)
        return np.take_along_axis(nodes, _smallest_indices(distances, k), axis=1)


def _smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmin(axis=1, keepdims=True)
    return np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
