"""Operations on columns of small matrices, each stored as a row-major nested array."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions import arrays
from fitloom.functions.base import ColumnLike, index_range, let


def full(n_rows: int, n_cols: int, value: Any) -> Column:
    """Create a matrix filled with `value`."""
    return F.array_repeat(F.array_repeat(F.lit(value), n_cols), n_rows)


def from_indexes(
    n_rows: int, n_cols: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Create a matrix whose entry (i, j) is `func(i, j)`."""
    return F.transform(
        index_range(n_rows),
        lambda i: F.transform(index_range(n_cols), lambda j: func(i, j)),
    )


def identity(size: int) -> Column:
    """Create an identity matrix of the given size."""
    return from_indexes(size, size, lambda i, j: (i == j).cast("int"))


def reshape(values: ColumnLike, n_rows: int, n_cols: int) -> Column:
    """Reshape a flat array into a matrix in row-major order."""
    return F.array(
        *[F.slice(values, row * n_cols + 1, n_cols) for row in range(n_rows)]
    )


def block(matrix: ColumnLike, rows: slice, columns: slice) -> Column:
    """Return the submatrix `matrix[rows, columns]`."""
    sliced = arrays.slice_array(matrix, rows.start, rows.stop, rows.step or 1)
    return F.transform(
        sliced,
        lambda row: arrays.slice_array(
            row, columns.start, columns.stop, columns.step or 1
        ),
    )


def column_at(matrix: ColumnLike, index: int) -> Column:
    """Return `matrix[:, index]`."""
    return F.transform(matrix, lambda row: arrays.at(row, index))


def gather_entries(
    matrix: ColumnLike, rows: Sequence[int] | Column, columns: Sequence[int] | Column
) -> Column:
    """Return the entry at (rows[k], columns[k]) for each k. Indexes can be given as lists or array columns."""

    def get_element(values: ColumnLike, index: Column) -> Column:
        return F.get(values, F.when(index < 0, F.size(values) + index).otherwise(index))

    rows, columns = (
        indexes if isinstance(indexes, Column) else F.lit(list(indexes))
        for indexes in (rows, columns)
    )
    return F.zip_with(
        rows, columns, lambda i, j: get_element(get_element(matrix, i), j)
    )


def filter_entries(matrix: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return the entries that satisfy `predicate` as a flat array in row-major order."""
    return F.filter(F.flatten(matrix), predicate)


def diagonal(matrix: ColumnLike) -> Column:
    """Return the main diagonal of a square matrix."""
    return F.transform(matrix, lambda row, i: F.get(row, i))


def transpose(matrix: ColumnLike) -> Column:
    """Transpose the matrix."""

    def swap_axes(rows: Column) -> Column:
        return F.transform(
            F.get(rows, 0), lambda _, j: F.transform(rows, lambda row: F.get(row, j))
        )

    return let(matrix, swap_axes)


def map_entries(matrix: ColumnLike, func: Callable[[Column], Column]) -> Column:
    """Apply `func` element-wise, e.g. to take square roots or scale the matrix."""
    return F.transform(matrix, lambda row: F.transform(row, func))


def combine(
    left: ColumnLike, right: ColumnLike, func: Callable[[Column, Column], Column]
) -> Column:
    """Combine two matrices of the same shape element-wise using `func`."""
    return F.zip_with(left, right, lambda a, b: F.zip_with(a, b, func))


def row_sums(matrix: ColumnLike, result_type: str = "double") -> Column:
    """Return the sum of each row."""
    return F.transform(matrix, lambda row: arrays.total(row, result_type))


def column_sums(matrix: ColumnLike, result_type: str = "double") -> Column:
    """Return the sum of each column."""
    return row_sums(transpose(matrix), result_type)


def add_to_rows(matrix: ColumnLike, vector: ColumnLike) -> Column:
    """Add a vector to every row."""
    return F.transform(matrix, lambda row: F.zip_with(row, vector, lambda a, b: a + b))


def add_to_columns(matrix: ColumnLike, vector: ColumnLike) -> Column:
    """Add a vector to every column."""
    return F.zip_with(
        matrix,
        vector,
        lambda row, addend: F.transform(row, lambda value: value + addend),
    )


def outer(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the outer product of two vectors."""
    return F.transform(left, lambda a: F.transform(right, lambda b: a * b))


def times_vector(
    matrix: ColumnLike, vector: ColumnLike, result_type: str = "double"
) -> Column:
    """Compute the matrix-vector product."""
    return F.transform(matrix, lambda row: arrays.dot(row, vector, result_type))


def multiply_transposed(
    left: ColumnLike, right: ColumnLike, result_type: str = "double"
) -> Column:
    """Multiply `left` by the transpose of `right`."""
    return let(
        right,
        lambda rows: F.transform(
            left, lambda row: times_vector(rows, row, result_type)
        ),
    )


def multiply(
    left: ColumnLike, right: ColumnLike, result_type: str = "double"
) -> Column:
    """Compute the matrix product."""
    return multiply_transposed(left, transpose(right), result_type)
