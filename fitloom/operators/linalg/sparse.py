"""A tall sparse matrix stored as compressed sparse row (CSR) blocks, and sparse-dense matrix multiplication.

The DataFrame form has a unique `id`, the row's `columns` (zero-based indices) and their `values`. In a block, `columns`
and `values` are concatenated across rows, and row i occupies the slice `offsets[i]:offsets[i + 1]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.linalg.blocks import Block, Blocks, to_numpy

_NARROW_MAX_WIDTH = 32
_STACK_VALUES = 1 << 17


def to_sparse_rows(entries: DataFrame, key: str, column: str, value: str) -> DataFrame:
    """Group (key, column, value) entries into one sparse row per key."""
    entry = F.struct(
        F.col(column).cast("int").alias("column"),
        F.col(value).cast("double").alias("value"),
    )
    rows = entries.groupBy(F.col(key).alias("id")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return rows.select(
        "id",
        F.col("entries.column").alias("columns"),
        F.col("entries.value").alias("values"),
    )


def to_sparse_entries(rows: DataFrame) -> DataFrame:
    """Explode sparse rows into one row per entry, with its `column` and `value`. Inverse of `to_sparse_rows`."""
    entries = F.inline(F.arrays_zip("columns", "values")).alias("column", "value")
    return rows.select("*", entries).drop("columns", "values")


def compress(
    columns: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
) -> Block:
    """Convert Arrow list columns of indices and values to a CSR block."""
    columns, values = (
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        for array in (columns, values)
    )
    offsets = to_numpy(columns.offsets).astype(np.intp)
    return {
        "offsets": offsets - offsets[0],
        "columns": to_numpy(columns.flatten()),
        "values": to_numpy(values.flatten()),
    }


def to_sparse_blocks(
    rows: DataFrame, min_rows: int = 2_000, block_rows: int = 16_384
) -> Blocks:
    """Cache a sparse matrix as CSR blocks."""

    def to_csr_block(table: pa.Table) -> Block:
        return {
            "id": to_numpy(table["id"]),
            **compress(table["columns"], table["values"]),
        }

    return Blocks.of(
        rows.select("id", "columns", "values"), min_rows, block_rows, to_csr_block
    )


def entry_row_indices(block: Block) -> np.ndarray:
    """Return the row index of each stored entry."""
    return np.arange(len(block["offsets"]) - 1).repeat(np.diff(block["offsets"]))


def slice_rows(block: Block, row_slice: slice) -> Block:
    """Return a contiguous range of rows from a CSR block."""
    offsets = block["offsets"][row_slice.start : row_slice.stop + 1]
    entries = slice(offsets[0], offsets[-1])
    return {
        "offsets": offsets - offsets[0],
        "columns": block["columns"][entries],
        "values": block["values"][entries],
    }


def sparse_matmul(block: Block, dense: np.ndarray) -> np.ndarray:
    """Multiply a CSR block by a dense matrix."""
    row_count = len(block["offsets"]) - 1
    columns = block["columns"]
    values = block["values"].astype(dense.dtype)
    dense, product = np.ascontiguousarray(dense), np.zeros(
        (row_count, dense.shape[1]), dense.dtype
    )
    if dense.shape[1] <= _NARROW_MAX_WIDTH:
        rows = entry_row_indices(block)
        for index, dense_column in enumerate(dense.T):
            product[:, index] = np.bincount(
                rows, values * dense_column[columns], row_count
            )
        return product
    # Bucket rows by entry count so that each bucket can use batched matrix multiplication.
    lengths = np.diff(block["offsets"])
    for length in np.unique(lengths[lengths > 0]):
        bucket = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            bucket,
            min(
                1 + len(bucket) * length * dense.shape[1] // _STACK_VALUES, len(bucket)
            ),
        ):
            entries = block["offsets"][rows, None] + np.arange(length)
            product[rows] = (
                values[entries][:, None] @ dense.take(columns[entries], axis=0)
            )[:, 0]
    return product


def sparse_transpose_matmul(block: Block, dense: np.ndarray, width: int) -> np.ndarray:
    """Compute `X.T @ dense`, where X is a CSR block with `width` columns."""
    rows = entry_row_indices(block)
    if dense.shape[1] <= _NARROW_MAX_WIDTH:
        return np.array(
            [
                np.bincount(
                    block["columns"], block["values"] * dense_column[rows], width
                )
                for dense_column in dense.T
            ]
        ).T
    order = np.argsort(block["columns"], kind="stable")
    offsets = np.searchsorted(block["columns"][order], np.arange(width + 1))
    return sparse_matmul(
        {"offsets": offsets, "columns": rows[order], "values": block["values"][order]},
        dense,
    )


def gram_times(dense: np.ndarray, block: Block) -> np.ndarray:
    """Compute one block's contribution to the Gram matrix product `X.T @ X @ dense`."""
    return sparse_transpose_matmul(block, sparse_matmul(block, dense), len(dense))
