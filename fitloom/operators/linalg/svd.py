"""Truncated singular value decomposition (SVD) of a sparse matrix."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_columns
from fitloom.functions.base import index_range
from fitloom.functions.randomness import normal
from fitloom.operators.features.pca import orient
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.linalg.blocks import Blocks, numpy_udf
from fitloom.operators.linalg.factor import factorize
from fitloom.operators.linalg.sparse import gram_times, to_sparse_blocks, to_sparse_rows
from fitloom.runtime import local_table, materialize

MAX_BASIS_VALUES = 1 << 23
"""Maximum number of values in the dense basis sent to the tasks, which has one row per sparse matrix column."""


def _oversampled_rank(rank: int) -> int:
    """Return the number of vectors to iterate on. Oversampling makes the top `rank` converge much faster."""
    return 4 * rank + 4


def _has_small_basis(width: int, rank: int) -> bool:
    return width * _oversampled_rank(rank) <= MAX_BASIS_VALUES


@dataclass(frozen=True, eq=False)
class TruncatedSvd:
    """The largest singular values, and their right singular vectors as the columns of `axes`."""

    singular_values: np.ndarray
    axes: np.ndarray


def truncated_svd(
    blocks: Blocks,
    width: int,
    rank: int,
    tolerance: float = 1e-10,
    max_passes: int = 100,
) -> TruncatedSvd:
    """Compute the truncated SVD with a block Krylov method, extending the basis with its residuals on each pass.

    This takes about a dozen passes, compared with a hundred for the single-vector method in Spark's `computeSVD`.
    """
    if not _has_small_basis(width, rank):
        raise ValueError(
            f"{width} columns are too many to send to the tasks; use `singular_vector_table`."
        )
    vector_count = _oversampled_rank(rank)
    basis = products = np.zeros((width, 0))
    eigvals = np.zeros(0)
    directions = np.random.default_rng(0).normal(size=(width, vector_count))
    for _ in range(max_passes if blocks.row_count else 0):
        directions = _orthonormalise(directions, basis)
        if not directions.size:
            break
        basis = np.hstack([basis, directions])
        products = np.hstack(
            [products, blocks.wide_sum(partial(gram_times, directions))]
        )
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][: 3 * vector_count]
        eigvecs = eigvecs[:, ::-1][:, : 3 * vector_count]
        basis = basis @ eigvecs
        products = products @ eigvecs
        directions = (products - basis * eigvals)[:, :vector_count]
        if (
            np.linalg.norm(directions[:, :rank], axis=0).max()
            <= tolerance * eigvals[:rank][-1] + 1e-14 * eigvals[0]
        ):
            break
    return TruncatedSvd(
        np.sqrt(np.maximum(eigvals[:rank], 0)),
        orient(basis[:, :rank].T).T if basis.size else basis,
    )


def _orthonormalise(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise `directions` against `basis`, dropping any that are linearly dependent."""
    directions = directions / np.maximum(np.linalg.norm(directions, axis=0), 1e-300)
    for _ in range(2):
        u, singular_values, _ = np.linalg.svd(
            directions - basis @ (basis.T @ directions), full_matrices=False
        )
        directions = u[:, singular_values > 1e-8]
    return directions


def projection(rank: int) -> Column:
    """Build an aggregate expression that sums `value * factors` over entries joined to their `factors`."""
    return F.array(
        *[F.sum(F.col("value") * factor) for factor in to_columns("factors", rank)]
    ).cast("array<double>")


def singular_vector_table(
    entries: DataFrame, width: int, rank: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the largest singular values and a (column, factors) DataFrame of right singular vectors.

    Supports matrices of any width. The (id, column, value) `entries` are grouped into rows only if even a fully
    dense row would be far smaller than the basis.
    """
    if not _has_small_basis(width, rank):
        return _svd_by_joins(entries, rank)
    with to_sparse_blocks(to_sparse_rows(entries, "id", "column", "value")) as blocks:
        svd = truncated_svd(blocks, width, rank)
    return svd.singular_values, local_table(
        blocks.spark, enumerate(svd.axes), "column int, factors array<double>"
    )


def _svd_by_joins(
    entries: DataFrame, rank: int, tolerance: float = 1e-12, max_steps: int = 200
) -> tuple[np.ndarray, DataFrame]:
    """Run subspace iteration with both the left and right vectors stored as DataFrames.

    This needs more passes, but neither set of vectors has to fit in memory.
    """
    vector_count = _oversampled_rank(rank)
    factor_cols = {
        f"factor_{index}": factor
        for index, factor in enumerate(to_columns("factors", vector_count))
    }

    def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        joined_df = lookup_join(entries, vectors, [join_key], "inner")
        return materialize(
            joined_df.groupBy(group_key).agg(projection(vector_count).alias("factors"))
        )

    def transform_factors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
        return vectors.withColumn(
            "factors",
            numpy_udf(lambda factors: factors @ matrix, "array<double>")("factors"),
        )

    initial_factors = F.transform(
        index_range(vector_count), lambda index: normal(0, "column", index)
    )
    basis = entries.select("column").distinct().withColumn("factors", initial_factors)
    eigvals = np.zeros(vector_count)
    for _ in range(max_steps):
        products = multiply(multiply(basis, "column", "id"), "id", "column")
        previous_eigvals = eigvals
        _, eigvals, rotation = np.linalg.svd(
            factorize(products, factor_cols)[list(factor_cols)], full_matrices=False
        )
        basis = transform_factors(
            products,
            rotation.T / np.where(eigvals > tolerance * eigvals[0], eigvals, np.inf),
        )
        if np.abs(eigvals - previous_eigvals)[:rank].max() <= tolerance * eigvals[0]:
            break
    return np.sqrt(eigvals[:rank]), materialize(
        basis.withColumn("factors", F.slice("factors", 1, rank))
    )
