"""Grouped aggregates, value counts, pivots and transposition. Rows with a null grouping key are excluded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import all_of, any_of
from fitloom.operators.frames.missing import value_or_null
from fitloom.runtime import collect_bounded, materialize

MAX_PIVOT_COLUMNS = 1_000


def aggregate_groupings(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    aggregates: Mapping[str, Column],
    label_col: str = "grouped_by",
) -> DataFrame:
    """Compute the same aggregates over several named grouping sets with one scan and one shuffle."""
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    label_exprs = [
        F.when(
            all_of(F.grouping(key) == int(key not in grouping) for key in keys), name
        )
        for name, grouping in groupings.items()
    ]
    grouped = df.groupingSets(
        [list(grouping) for grouping in groupings.values()], *keys
    ).agg(
        F.coalesce(*label_exprs).alias(label_col),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    has_keys = any_of(
        (F.col(label_col) == name) & all_of(F.col(key).isNotNull() for key in grouping)
        for name, grouping in groupings.items()
    )
    return grouped.filter(has_keys).select(label_col, *keys, *aggregates)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each combination of values with its `value_count` and its `share` of all counted rows."""
    counts = materialize(
        df.dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("value_count"))
    )
    total = counts.agg(F.sum("value_count")).first()[0]
    return counts.withColumn(
        "share", F.col("value_count") / F.lit(total).cast("bigint")
    )


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[Any] | None = None,
    aggregate: Callable[[str], Column] = F.avg,
) -> DataFrame:
    """Group by `index`, pivot on `pivot_col` and aggregate `value_col`, using the mean by default.

    Passing `pivot_values` avoids an extra scan to find them. Groups whose values are all missing are omitted.
    """
    valid_df = df.withColumn(value_col, value_or_null(df, value_col)).dropna(
        subset=[*index, pivot_col, value_col]
    )
    if pivot_values is None:
        pivot_values = sorted(
            row[0]
            for row in collect_bounded(
                valid_df.select(pivot_col).distinct(), MAX_PIVOT_COLUMNS, "levels"
            )
        )
    return (
        valid_df.filter(F.col(pivot_col).isin(*pivot_values))
        .groupBy(*index)
        .pivot(pivot_col, list(pivot_values))
        .agg(aggregate(value_col))
    )


def to_long(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `measure` (the column name) and `value`. Non-finite values become null."""
    numeric_df = df.select(
        *keep, *[value_or_null(df, name).cast("double").alias(name) for name in columns]
    )
    return numeric_df.unpivot(list(keep), list(columns), "measure", "value")


def transpose(df: DataFrame, header_col: str) -> DataFrame:
    """Transpose a summary table, using the values of `header_col` as the new column names."""
    long_df = to_long(
        df, [name for name in df.columns if name != header_col], keep=[header_col]
    )
    return pivot_table(long_df, ["measure"], header_col, "value", aggregate=F.first)
