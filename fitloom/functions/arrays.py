"""Python-style list and set operations on array columns.

Indexes are zero-based and negative indexes count from the end. Out-of-bounds lookups return null instead of raising.
Spark built-ins (`size`, `concat`, `sort_array`, `array_union`, etc.) are not duplicated here.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column, let
from fitloom.functions.scalars import is_finite


def to_columns(values: ColumnLike, count: int) -> list[Column]:
    """Return the first `count` elements as separate columns."""
    return [F.get(values, index) for index in range(count)]


def _normalize_index(values: ColumnLike, index: int) -> Column:
    return F.lit(index) if index >= 0 else F.size(values) + index


def at(values: ColumnLike, index: int) -> Column:
    """Return `values[index]`."""
    return F.get(values, _normalize_index(values, index))


def take(values: ColumnLike, indexes: Sequence[int]) -> Column:
    """Return the elements at `indexes`, in the order given."""
    return F.when(
        column(values).isNotNull(), F.array(*[at(values, index) for index in indexes])
    )


def slice_array(
    values: ColumnLike, start: int | None = None, stop: int | None = None, step: int = 1
) -> Column:
    """Return `values[start:stop:step]`."""
    if step == 0:
        raise ValueError("The step of a slice cannot be zero.")
    if step < 0:
        reversed_bounds = [
            None if index is None else -index - 1 for index in (start, stop)
        ]
        return slice_array(F.reverse(values), *reversed_bounds, -step)

    def apply_slice(array: Column) -> Column:
        first = F.greatest(_normalize_index(array, start or 0), F.lit(0))
        end = F.size(array) if stop is None else _normalize_index(array, stop)
        return F.filter(
            array, lambda _, i: (i >= first) & (i < end) & ((i - first) % step == 0)
        )

    return let(values, apply_slice)


def set_at(values: ColumnLike, index: int, item: Any) -> Column:
    """Replace the element at `index` with `item`."""
    return F.transform(
        values,
        lambda old, i: F.when(i == _normalize_index(values, index), item).otherwise(
            old
        ),
    )


def delete_at(values: ColumnLike, index: int = -1) -> Column:
    """Remove the element at `index` (the last element by default)."""
    return F.filter(values, lambda _, i: i != _normalize_index(values, index))


def index_of(values: ColumnLike, item: Any) -> Column:
    """Return the index of the first occurrence of `item`, or null if it is not found."""
    return (F.nullif(F.array_position(values, item), F.lit(0)) - 1).cast("int")


def count_of(values: ColumnLike, item: Any) -> Column:
    """Count the occurrences of `item`."""
    return F.array_size(values) - F.array_size(F.array_remove(values, item))


def remove_first(values: ColumnLike, item: Any) -> Column:
    """Remove the first occurrence of `item`, if present."""
    return let(
        index_of(values, item),
        lambda match_index: F.filter(values, lambda _, i: ~i.eqNullSafe(match_index)),
    )


def repeated(values: ColumnLike, count: int) -> Column:
    """Concatenate `count` copies of the array."""
    return F.flatten(F.array_repeat(values, count))


def compare(left: ColumnLike, right: ColumnLike) -> Column:
    """Return -1, 0 or 1 if `left` is lexicographically less than, equal to or greater than `right`."""
    left, right = column(left), column(right)
    return (left > right).cast("int") - (left < right).cast("int")


def total(values: ColumnLike, result_type: str = "double") -> Column:
    """Return the sum of the elements, or 0 for an empty array."""
    return F.aggregate(
        values, F.lit(0).cast(result_type), lambda acc, value: acc + value
    )


def dot(left: ColumnLike, right: ColumnLike, result_type: str = "double") -> Column:
    """Compute the dot product of two arrays of equal length."""
    return total(
        F.zip_with(left, right, lambda a, b: a.cast(result_type) * b), result_type
    )


def norm(values: ColumnLike) -> Column:
    """Compute the L2 (Euclidean) norm."""
    return F.sqrt(dot(values, values))


def l2_normalize(values: ColumnLike) -> Column:
    """Scale the array to unit L2 norm. Return null for a zero vector."""
    return let(
        norm(values),
        lambda l2_norm: F.when(
            l2_norm > 0, F.transform(values, lambda value: value / l2_norm)
        ),
    )


def is_finite_vector(values: ColumnLike, length: int) -> Column:
    """Check whether the array has exactly `length` elements, all of them finite."""
    return (F.size(values) == length) & F.forall(values, is_finite)


def one_hot(index: ColumnLike, length: Column | int) -> Column:
    """One-hot encode `index` as an array of size `length`. A null or out-of-range index produces all zeros."""
    return F.transform(
        F.array_repeat(F.lit(0), length),
        lambda _, i: i.eqNullSafe(column(index)).cast("int"),
    )


def argmax(values: ColumnLike) -> Column:
    """Return the index of the first occurrence of the maximum."""
    return index_of(values, F.array_max(values))


def softmax(scores: ColumnLike) -> Column:
    """Convert log scores to probabilities. The maximum is subtracted first so that underflow cannot cause 0 / 0."""

    def normalize(weights: Column) -> Column:
        return let(
            total(weights),
            lambda total_weight: F.transform(
                weights, lambda weight: weight / total_weight
            ),
        )

    def shifted_exp(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(
                logits, lambda logit: F.exp(logit - max_logit)
            ),
        )

    return let(let(scores, shifted_exp), normalize)


def set_add(values: ColumnLike, *items: Any) -> Column:
    """Add `items` to the array and deduplicate the result."""
    return F.array_union(values, F.array(*map(F.lit, items)))


def set_discard(values: ColumnLike, *items: Any) -> Column:
    """Remove `items` from the array, if present, and deduplicate the result."""
    return F.array_except(values, F.array(*map(F.lit, items)))


def symmetric_difference(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the distinct elements that are in exactly one of the arrays, in ascending order."""
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def is_subset(left: ColumnLike, right: ColumnLike) -> Column:
    """Check whether `right` contains every element of `left`."""
    return F.array_size(F.array_except(left, right)) == 0


def is_disjoint(left: ColumnLike, right: ColumnLike) -> Column:
    """Check whether the arrays have no elements in common."""
    return F.array_size(F.array_intersect(left, right)) == 0
