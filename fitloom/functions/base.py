"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnLike, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row regardless of how often it is referenced.

    Spark inlines column expressions, so an expensive one inside an array lambda would otherwise run once per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def index_range(count: Column | int) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is less than 1."""
    count = F.lit(count)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).when(
        count <= 0, F.array().cast("array<int>")
    )
