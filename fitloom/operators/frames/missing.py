"""Detect, drop and fill missing values. Null, NaN and infinities all count as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.base import all_of
from fitloom.functions.scalars import finite_or_null, is_finite
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.ordering import with_last_non_null, with_bounded_window


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that both behave the same in grouping, sorting and joins."""
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in _float_columns(df)}
    )


def value_or_null(df: DataFrame, name: str) -> Column:
    """Return the column with missing values replaced by null."""
    return finite_or_null(name) if name in _float_columns(df) else F.col(name)


def is_complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return a condition that is true for rows with no missing values in `subset` (all columns by default)."""
    float_cols = _float_columns(df)
    return all_of(
        is_finite(name) if name in float_cols else F.col(name).isNotNull()
        for name in subset or df.columns
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in `subset` (all columns by default)."""
    return df.filter(is_complete(df, subset))


def missing_mask(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each column not in `keep` with a boolean missing-value indicator."""
    return df.withColumns(
        {
            name: value_or_null(df, name).isNull()
            for name in df.columns
            if name not in keep
        }
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its count and fraction of missing values, computed in a single pass."""
    counts = missing_mask(df).agg(
        F.count("*").alias("_rows"),
        *[F.count_if(name).alias(name) for name in df.columns],
    )
    long_df = counts.unpivot("_rows", df.columns, "column_name", "missing_count")
    missing_share = F.try_divide("missing_count", "_rows")
    return long_df.select(
        "column_name",
        F.col("_rows").alias("row_count"),
        "missing_count",
        missing_share.alias("missing_share"),
    )


def fill_constant(
    df: DataFrame, column_map: Mapping[str, str], value: Any
) -> DataFrame:
    """Fill missing values with a constant. `column_map` maps each output column to its source, which may be itself."""
    return df.withColumns(
        {
            name: F.coalesce(value_or_null(df, source), F.lit(value))
            for name, source in column_map.items()
        }
    )


def fill_mean(
    df: DataFrame, column_map: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with the mean of the column's non-missing values, globally or per `by` group."""
    means = df.groupBy(*by).agg(
        *[
            F.avg(value_or_null(df, source)).alias(f"_{name}")
            for name, source in column_map.items()
        ]
    )
    if by:
        with_means = lookup_join(df, means, by, null_safe=True)
    else:
        with_means = df.withColumns(
            {
                name: F.lit(mean).cast("double")
                for name, mean in means.first().asDict().items()
            }
        )
    fill_exprs = {
        name: F.coalesce(value_or_null(df, source), f"_{name}")
        for name, source in column_map.items()
    }
    return with_means.withColumns(fill_exprs).drop(*[f"_{name}" for name in column_map])


def fill_from_neighbours(
    df: DataFrame,
    order: Sequence[str],
    forward: Mapping[str, str] | None = None,
    backward: Mapping[str, str] | None = None,
    limit: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill the `forward` columns and backward-fill the `backward` columns. Both map outputs to sources.

    If `limit` is set, each value fills at most that many consecutive missing rows.
    """
    ffill_exprs = {
        name: value_or_null(df, source) for name, source in (forward or {}).items()
    }
    bfill_exprs = {
        name: value_or_null(df, source) for name, source in (backward or {}).items()
    }
    if limit is None:
        df = df.withColumns(ffill_exprs | bfill_exprs)
        for names, direction in ((ffill_exprs, F.asc), (bfill_exprs, F.desc)):
            if names:
                df = with_last_non_null(
                    df,
                    {name: name for name in names},
                    [direction(key) for key in order],
                    by,
                )
        return df

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(-limit, 0)
        following = window.rowsBetween(0, limit)
        return {
            name: F.last(value, ignorenulls=True).over(preceding)
            for name, value in ffill_exprs.items()
        } | {
            name: F.first(value, ignorenulls=True).over(following)
            for name, value in bfill_exprs.items()
        }

    return with_bounded_window(df, build_columns, limit, order, by)
