"""Arithmetic, logical and recoding functions that return null for undefined results instead of failing the job."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, all_of, column


def is_finite(value: ColumnLike) -> Column:
    """Check that the value is not null, NaN or infinite, using plain comparisons to allow predicate pushdown."""
    value = column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def all_finite(values: Iterable[ColumnLike]) -> Column:
    """Check whether all values are finite."""
    return all_of(is_finite(value) for value in values)


def finite_or_null(value: ColumnLike) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), column(value))


def safe_divide(
    dividend: ColumnLike, divisor: ColumnLike, fallback: float | None = None
) -> Column:
    """Return `dividend / divisor` (true division), or `fallback` if the divisor is zero."""
    return F.when(column(divisor) == 0, F.lit(fallback).cast("double")).otherwise(
        F.try_divide(dividend, divisor)
    )


def floor_modulo(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Return the remainder with the divisor's sign, as in Python, or null if the divisor is zero."""
    divisor = column(divisor)
    remainder = F.try_mod(dividend, divisor)
    return F.when(
        (remainder != 0) & ((remainder < 0) != (divisor < 0)), remainder + divisor
    ).otherwise(remainder)


def floor_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Return `dividend // divisor` (floor division, exact for all 64-bit values), or null if the divisor is zero."""
    truncated = F.call_function(
        "div", column(dividend), F.nullif(column(divisor), F.lit(0))
    )
    return truncated - (
        floor_modulo(dividend, divisor) != F.try_mod(dividend, divisor)
    ).cast("int")


def safe_log(value: ColumnLike) -> Column:
    """Return the natural logarithm, or null unless the value is finite and positive."""
    return F.log(finite_or_null(value))


def safe_sqrt(value: ColumnLike) -> Column:
    """Return the square root, or null if the value is negative."""
    return F.when(column(value) >= 0, F.sqrt(value))


def sigmoid(value: ColumnLike) -> Column:
    """Compute the logistic function 1 / (1 + exp(-value))."""
    return 1.0 / (1.0 + F.exp(-column(value).cast("double")))


def odds(probability: ColumnLike) -> Column:
    """Return the odds p / (1 - p), or null unless 0 <= p < 1."""
    probability = column(probability)
    return F.when(
        (probability >= 0) & (probability < 1),
        F.try_divide(probability, 1 - probability),
    )


def log_odds(probability: ColumnLike) -> Column:
    """Return the logit (the inverse of `sigmoid`), or null unless 0 < p < 1."""
    return F.log(odds(probability))


def odds_ratio(probability: ColumnLike, baseline: ColumnLike) -> Column:
    """Compute the odds ratio of `probability` relative to `baseline`."""
    return F.try_divide(odds(probability), odds(baseline))


def normal_density(value: ColumnLike, mean: ColumnLike, stddev: ColumnLike) -> Column:
    """Return the normal probability density at `value`, or null if `stddev` is zero."""
    z = F.try_divide(column(value) - column(mean), stddev)
    return F.try_divide(F.exp(-z * z / 2), column(stddev) * math.sqrt(2 * math.pi))


def row_sum(*values: ColumnLike, default: float = 0) -> Column:
    """Sum the columns row-wise, replacing nulls with `default`."""
    return sum((F.coalesce(value, F.lit(default)) for value in values), F.lit(0))


def weighted_sum(
    values: Sequence[ColumnLike], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Compute `intercept + sum(weight * value)` as a single expression."""
    terms = (
        column(value) * float(weight)
        for value, weight in zip(values, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))


def recode(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Replace values using a small mapping. Unmapped values become `default`, and nulls are preserved."""
    value = column(value)
    result = F.when(value.isNull(), None)
    for old, new in mapping.items():
        result = result.when(value == old, new)
    return result.otherwise(default)


def choose(index: ColumnLike, choices: Sequence[Any]) -> Column:
    """Return the choice at the zero-based `index`, or null if the index is negative or out of range."""
    return F.get(F.lit(list(choices)), column(index).cast("int"))


def bucketize(
    value: ColumnLike, labels_by_threshold: Mapping[float, Any], below: Any
) -> Column:
    """Return the label of the highest threshold <= `value`, or `below` if there is none. Nulls are preserved."""
    value = column(value)
    result = F.when(value.isNull(), None)
    for threshold in sorted(labels_by_threshold, reverse=True):
        result = result.when(value >= threshold, labels_by_threshold[threshold])
    return result.otherwise(below)
