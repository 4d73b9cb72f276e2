"""Divisive hierarchical clustering of sparse vectors with bisecting k-means.

Two centroids split a cluster along a hyperplane. Each hyperplane is initialised orthogonal to the cluster's principal
direction (Boley 1998), which puts rows on both sides unless they are all identical, and then refined with Lloyd's
algorithm. All clusters of a level are split in the same passes, and each row is compared only with its own cluster's
hyperplane, so the cost per level is linear in the number of matrix entries. Rows stay in their partitions.

Most columns are rare and occur in few clusters, so the hyperplanes store values only for the (column, cluster) *pairs*
that occur. While the tree is being built, these pairs serve as the columns of the blocks.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.functions.scalars import choose
from fitloom.operators.linalg.blocks import Block, Blocks
from fitloom.operators.linalg.factors import (
    Combine,
    Factors,
    Overall,
    Step,
    with_original_columns,
)
from fitloom.operators.linalg.hashing import uniform_at
from fitloom.operators.linalg.sparse import entry_row_indices, to_sparse_blocks
from fitloom.runtime import local_table

MAX_LEVELS = 10
"""Maximum tree depth, limited because every matrix column stores one sum per cluster."""

_CLUSTER, _NORMAL, _SUM, _EARLIER_NORMAL, _IS_BELOW, _IS_ABOVE, _FIRST_CHILD = range(7)
"""Indices into a pair's factors. The last three hold the sides it occurs on and its first index at the next level."""

_POWER_ITERATIONS = 3
_PLANE_TOLERANCE = 1e-12
_NO_ROW_ID = np.iinfo(np.int64).max
_LEAF_SCHEMA = "id bigint, leaf int, distance double"


class Bisection(NamedTuple):
    """Clustering result: `rows` holds (id, leaf, distance, path), and `means` holds each column's mean per leaf."""

    rows: DataFrame
    means: Factors


@dataclass(frozen=True, eq=False)
class _Hyperplanes:
    """The norm |w| and offset b of each cluster's hyperplane dot(w, x) = b. The normals w are stored separately."""

    lengths: np.ndarray
    offsets: np.ndarray

    def heights(self, block: Block, normals: np.ndarray) -> np.ndarray:
        """Return each row's signed distance to its cluster's hyperplane."""
        labels = block["cluster"]
        return (
            _row_dot_products(block, normals[block["columns"]]) - self.offsets[labels]
        ) / np.maximum(self.lengths, 1e-150)[labels]

    def sides(self, block: Block, normals: np.ndarray) -> np.ndarray:
        """Return whether each row is above its hyperplane, with a tolerance so rounding error cannot cause a split."""
        return self.heights(block, normals) > _PLANE_TOLERANCE


def bisect(
    df: DataFrame, width: int, levels: int, tolerance: float = 0.005, seed: int = 0
) -> Bisection:
    """Run bisecting k-means for `levels` levels, splitting every cluster that contains distinct vectors.

    `df` is a sparse matrix that uses all of its `width` columns. A level converges when at most a `tolerance` fraction
    of all rows are closer to the sibling cluster's centroid than to their own. A row's `path` has one character per
    split: '0' for the side with the smallest id and '1' for the other. `distance` is the Euclidean distance to its
    leaf's centroid.
    """
    if levels > MAX_LEVELS:
        raise ValueError(
            f"At most {MAX_LEVELS} levels are possible at once; bisect the rows of a leaf to go deeper."
        )
    leaves = 1 << levels
    blocks = to_sparse_blocks(df, min_rows=1_000)
    with blocks as input_blocks:
        if not blocks.row_count:
            empty_df = local_table(df.sparkSession, [], f"{_LEAF_SCHEMA}, path string")
            return Bisection(
                empty_df,
                Factors.start(blocks, 0, leaves, lambda _: np.zeros((0, leaves))),
            )
        blocks, num_pairs = input_blocks.mapped(_init_root_cluster), width
    for level in range(levels):
        with blocks as parents:
            blocks, num_pairs = _split_clusters(
                parents,
                num_pairs,
                1 << level,
                tolerance,
                seed + level,
                level == levels - 1,
            )

    with blocks:
        empty_factors = Factors.start(
            blocks, width, leaves, lambda indices: np.zeros((len(indices), 0))
        )
        sums, sizes = empty_factors.sweep(partial(_cluster_sums_and_sizes, leaves))
        means = sums.map(lambda x: x / np.maximum(sizes, 1))
        assignments = means.project(
            partial(_centroid_distances, means.total(lambda x: (x**2).sum(axis=0)))
        )
        paths = _leaf_paths(
            blocks.reduce(partial(_min_id_per_leaf, leaves), np.minimum), sizes > 0
        )
    with assignments:
        assignments_df = assignments.to_rows(lambda block: [block], _LEAF_SCHEMA)
    return Bisection(assignments_df.withColumn("path", choose("leaf", paths)), means)


def _init_root_cluster(block: Block) -> Block:
    """Assign all rows to cluster 0. `origins` holds the original column of each pair in the block, in pair order."""
    return block | {
        "cluster": np.zeros(len(block["id"]), int),
        "origins": np.unique(block["columns"]),
    }


def _split_clusters(
    blocks: Blocks,
    num_pairs: int,
    clusters: int,
    tolerance: float,
    seed: int,
    is_last_level: bool,
) -> tuple[Blocks, int | None]:
    """Split each cluster c into 2c and 2c + 1 and count the new pairs. The last level restores the original columns."""
    empty_factors = Factors.start(
        blocks,
        num_pairs,
        _EARLIER_NORMAL + 1,
        lambda indices: np.zeros((len(indices), 0)),
    )
    factors, sizes = _sweep_and_release(
        empty_factors, partial(_pair_statistics, clusters), partial(_init_factors, seed)
    )
    for _ in range(_POWER_ITERATIONS):
        factors, _ = _sweep_and_release(
            factors,
            partial(_power_iteration_step, _planes_through_centroids(factors, sizes)),
            _with_normals,
        )

    prev_planes = planes = _planes_through_centroids(factors, sizes)
    for iteration in itertools.count():
        swept, (above, reassigned) = factors.sweep(
            partial(_sums_above_planes, planes, prev_planes)
        )
        # The current planes bisect the previous assignment's centroids, so convergence applies to that assignment.
        if iteration and reassigned.sum() <= tolerance * blocks.row_count:
            break
        factors.discard()
        squared_norms, offsets = swept.total(
            partial(_bisector_partials, sizes - above, above)
        )
        factors = swept.map(partial(_turn, sizes - above, above))
        swept.discard()
        planes, prev_planes = _Hyperplanes(np.sqrt(squared_norms), offsets), planes

    if is_last_level:
        return factors.project(partial(_assign_to_leaves, prev_planes)), None
    side_usage, _ = factors.sweep(partial(_pair_side_usage, prev_planes))
    children = side_usage.with_offsets(_child_counts).project(
        partial(_assign_to_children, prev_planes)
    )
    return children, int(side_usage.total(lambda x: _child_counts(x).sum()))


def _sweep_and_release(
    factors: Factors, step: Step, combine: Combine
) -> tuple[Factors, Overall]:
    """Run a sweep, then release the input factors."""
    result = factors.sweep(step, combine)
    factors.discard()
    return result


def _row_dot_products(block: Block, factors: np.ndarray) -> np.ndarray:
    """Return the dot product of each row with `factors`, which has one value per entry."""
    return np.bincount(
        entry_row_indices(block), block["values"] * factors, len(block["id"])
    )


def _weighted_pair_sums(
    block: Block, weights: np.ndarray, num_pairs: int
) -> np.ndarray:
    """Return the row-weighted sum of each pair's entries."""
    return np.bincount(
        block["columns"], block["values"] * weights[entry_row_indices(block)], num_pairs
    )[:, None]


def _sum_by_cluster(
    factors: np.ndarray, clusters: int, *values: np.ndarray
) -> np.ndarray:
    """Sum each array of per-pair values by cluster."""
    return np.array(
        [
            np.bincount(factors[:, _CLUSTER].astype(int), pair_values, clusters)
            for pair_values in values
        ]
    )


def _cluster_sums_and_sizes(
    clusters: int, block: Block, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    flat_indices = (
        block["columns"] * clusters + block["cluster"][entry_row_indices(block)]
    )
    sums = np.bincount(flat_indices, block["values"], len(factors) * clusters).reshape(
        len(factors), clusters
    )
    return sums, np.bincount(block["cluster"], minlength=clusters)


def _pair_statistics(
    clusters: int, block: Block, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (1, cluster, original column, sum of entries) for each pair, along with the cluster sizes."""
    ones = np.ones(len(block["id"]))
    labels = np.zeros(len(factors))
    labels[block["columns"]] = block["cluster"][entry_row_indices(block)]
    stats = np.column_stack(
        [
            np.ones(len(factors)),
            labels,
            block["origins"],
            _weighted_pair_sums(block, ones, len(factors)),
        ]
    )
    return stats, np.bincount(block["cluster"], ones, clusters)


def _init_factors(seed: int, _: np.ndarray, described: np.ndarray) -> np.ndarray:
    """Initialise normals randomly. All blocks agree on a pair's cluster and column, so averaging recovers both."""
    labels, original_columns = (described[:, 1:3] / described[:, :1]).T
    normals = uniform_at(original_columns, labels, seed)
    return np.column_stack([labels, normals, described[:, 3], normals])


def _with_normals(factors: np.ndarray, normals: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [factors[:, _CLUSTER], normals, factors[:, _SUM], factors[:, _NORMAL]]
    )


def _planes_through_centroids(factors: Factors, sizes: np.ndarray) -> _Hyperplanes:
    def compute_partials(chunk: np.ndarray) -> np.ndarray:
        return _sum_by_cluster(
            chunk,
            len(sizes),
            chunk[:, _NORMAL] ** 2,
            chunk[:, _NORMAL] * chunk[:, _SUM],
        )

    squared_norms, dot_products = factors.total(compute_partials)
    return _Hyperplanes(np.sqrt(squared_norms), dot_products / np.maximum(sizes, 1))


def _power_iteration_step(
    planes: _Hyperplanes, block: Block, factors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Multiply each cluster's scatter matrix by its normal, rotating the normal towards the principal direction."""
    return (
        _weighted_pair_sums(
            block, planes.heights(block, factors[:, _NORMAL]), len(factors)
        ),
        0.0,
    )


def _sums_above_planes(
    planes: _Hyperplanes, earlier: _Hyperplanes, block: Block, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows above their hyperplanes, and count per cluster the rows above and the rows that changed sides."""
    is_above = planes.sides(block, factors[:, _NORMAL])
    clusters = len(planes.offsets)
    is_reassigned = is_above != earlier.sides(block, factors[:, _EARLIER_NORMAL])
    counts = np.array(
        [
            np.bincount(block["cluster"], mask, clusters)
            for mask in (is_above, is_reassigned)
        ]
    )
    return _weighted_pair_sums(block, is_above, len(factors)), counts


def _child_centroids(
    below: np.ndarray, above: np.ndarray, swept: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids below and above each hyperplane, or zeros if either side is empty."""
    labels = swept[:, _CLUSTER].astype(int)
    sums = swept[:, _SUM]
    sums_above = swept[:, -1]
    is_split = ((below > 0) & (above > 0))[labels]
    return (
        is_split * (sums - sums_above) / np.maximum(below, 1)[labels],
        is_split * sums_above / np.maximum(above, 1)[labels],
    )


def _bisector_partials(
    below: np.ndarray, above: np.ndarray, swept: np.ndarray
) -> np.ndarray:
    """Return partial sums for the squared norms and offsets of the hyperplanes that bisect the child centroids."""
    lower, upper = _child_centroids(below, above, swept)
    return _sum_by_cluster(
        swept, len(below), (upper - lower) ** 2, (upper - lower) * (upper + lower) / 2
    )


def _turn(below: np.ndarray, above: np.ndarray, swept: np.ndarray) -> np.ndarray:
    """Return the factors with each normal set to the difference between the child centroids."""
    lower, upper = _child_centroids(below, above, swept)
    return _with_normals(swept, upper - lower)


def _pair_side_usage(
    planes: _Hyperplanes, block: Block, factors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Flag whether each pair occurs below its hyperplane and whether it occurs above."""
    sides = planes.sides(block, factors[:, _EARLIER_NORMAL]).astype(int)
    is_used = np.zeros((len(factors), 2), bool)
    is_used[block["columns"], sides[entry_row_indices(block)]] = True
    return is_used, 0.0


def _child_counts(factors: np.ndarray) -> np.ndarray:
    return factors[:, _IS_BELOW] + factors[:, _IS_ABOVE]


def _assign_to_leaves(planes: _Hyperplanes, block: Block, factors: np.ndarray) -> Block:
    labels = 2 * block["cluster"] + planes.sides(block, factors[:, _EARLIER_NORMAL])
    return with_original_columns(block) | {
        "cluster": labels,
        "columns": block["origins"][block["columns"]],
    }


def _assign_to_children(
    planes: _Hyperplanes, block: Block, factors: np.ndarray
) -> Block:
    assigned, (is_used, _) = _assign_to_leaves(
        planes, block, factors
    ), _pair_side_usage(planes, block, factors)
    child_pairs = factors[:, _FIRST_CHILD, None] + factors[:, _IS_BELOW, None] * [0, 1]
    pair_indices = child_pairs.astype(
        np.int32 if child_pairs.max(initial=0) < 1 << 31 else np.int64
    )
    columns = pair_indices[
        block["columns"], (assigned["cluster"] % 2)[entry_row_indices(block)]
    ]
    return assigned | {
        "columns": columns,
        "origins": block["origins"].repeat(is_used.sum(axis=1)),
    }


def _centroid_distances(
    mean_squares: np.ndarray, block: Block, means: np.ndarray
) -> Block:
    row_indices = entry_row_indices(block)
    squared_norms = np.bincount(row_indices, block["values"] ** 2, len(block["id"]))
    dot_products = _row_dot_products(
        block, means[block["columns"], block["cluster"][row_indices]]
    )
    squared_distances = (
        squared_norms - 2 * dot_products + mean_squares[block["cluster"]]
    )
    thresholded = np.where(
        squared_distances > 1e-14 * squared_norms, squared_distances, 0.0
    )  # Drop rounding error.
    return {
        "id": block["id"],
        "leaf": block["cluster"],
        "distance": np.sqrt(thresholded),
    }


def _min_id_per_leaf(leaves: int, block: Block) -> np.ndarray:
    min_ids = np.full(leaves, _NO_ROW_ID)
    np.minimum.at(min_ids, block["cluster"], block["id"])
    return min_ids


def _leaf_paths(min_ids: np.ndarray, is_used: np.ndarray) -> list[str]:
    """Return the path of each leaf in a complete binary tree. Unsplit nodes (one empty side) add no character."""
    if len(is_used) == 1:
        return [""]
    subtrees = list(zip(np.split(min_ids, 2), np.split(is_used, 2), strict=True))
    bits = "01" if subtrees[0][0].min() < subtrees[1][0].min() else "10"
    bits = bits if all(used.any() for _, used in subtrees) else ("", "")
    return [
        bit + path
        for bit, subtree in zip(bits, subtrees, strict=True)
        for path in _leaf_paths(*subtree)
    ]
