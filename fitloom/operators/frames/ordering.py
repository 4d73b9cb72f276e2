"""Row numbers, running aggregates and bounded windows over whole DataFrames or groups of any size.

A standard window sends each group, or the whole DataFrame, to one task. These operators use range partitions ("slices")
that can split large groups. Each slice is processed independently, then adjusted using a summary table with one or two
rows per slice. `order` must be unique within a group for results to be deterministic.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, all_of, column
from fitloom.runtime import local_table, materialize

CHUNK_ROWS = 100_000

_GROUP = "_group"
_SLICE = "_slice"
_SEQUENCE = "_sequence"


def _range_partition(
    df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str], slices: int | None
) -> DataFrame:
    """Range-partition and sort the rows, then materialize them because recomputation could change the boundaries."""
    keys = [*by, *order]
    partitioned = (
        df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    )
    helper_cols = {
        _GROUP: F.struct(F.lit(0), *by),
        _SLICE: F.spark_partition_id(),
        _SEQUENCE: F.monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*keys).withColumns(helper_cols))


def _running_aggregate(
    partitioned: DataFrame,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    totals: bool = False,
) -> DataFrame:
    """Compute a running `aggregate` of each value within a slice and combine it with that of the preceding slices."""
    partials = partitioned.groupBy(_GROUP, _SLICE).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    all_slices = Window.partitionBy(_GROUP)
    preceding_slices = all_slices.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_stats = partials.select(
        _GROUP,
        _SLICE,
        F.count("*").over(all_slices).alias("_slices"),
        F.struct(
            *[
                aggregate(F.col(name)).over(preceding_slices).alias(name)
                for name in values
            ]
        ).alias("_earlier"),
        F.struct(
            *[aggregate(F.col(name)).over(all_slices).alias(name) for name in values]
        ).alias("_whole"),
    )
    # Only the first and last group of a slice can span multiple slices, which bounds the broadcast size.
    joined = partitioned.join(
        F.broadcast(slice_stats.filter(F.col("_slices") > 1)), [_GROUP, _SLICE], "left"
    )

    slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_SEQUENCE)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    unbounded_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = {}
    for name, value in values.items():
        output_cols[name] = combine(
            F.col("_earlier")[name], aggregate(value).over(running_window)
        )
        if totals:
            output_cols[f"{name}_overall"] = F.coalesce(
                F.col("_whole")[name], aggregate(value).over(unbounded_window)
            )
    return joined.withColumns(output_cols).drop(
        _GROUP, _SLICE, _SEQUENCE, "_slices", "_earlier", "_whole"
    )


def with_running_sums(
    df: DataFrame,
    sums: Mapping[str, ColumnLike],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    totals: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Add a per-group running sum for each entry in `sums`. With `totals`, add the group total as `<name>_overall`."""

    def add_ignoring_nulls(preceding_sum: Column, slice_sum: Column) -> Column:
        return F.coalesce(preceding_sum + slice_sum, preceding_sum, slice_sum)

    values = {name: column(value) for name, value in sums.items()}
    return _running_aggregate(
        _range_partition(df, order, by, slices),
        values,
        F.sum,
        add_ignoring_nulls,
        totals,
    )


def with_last_non_null(
    df: DataFrame,
    values: Mapping[str, ColumnLike],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """For each entry in `values`, add the group's last non-null value up to and including the current row."""
    sequenced_values = {
        name: F.when(
            column(value).isNotNull(), F.struct(_SEQUENCE, column(value).alias("value"))
        )
        for name, value in values.items()
    }
    latest = _running_aggregate(
        _range_partition(df, order, by, slices), sequenced_values, F.max, F.greatest
    )
    return latest.withColumns({name: F.col(name)["value"] for name in values})


def with_row_index(
    df: DataFrame,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add a consecutive zero-based row index per group. `size` names an optional column for the group's row count."""
    if by:
        with_counts = with_running_sums(
            df, {name: F.lit(1)}, order, by, totals=size is not None, slices=slices
        )
        indexed = with_counts.withColumn(name, F.col(name) - 1)
        return indexed.withColumnRenamed(f"{name}_overall", size) if size else indexed

    # Without groups, sequence numbers are already consecutive within a slice and only need an offset.
    partitioned = _range_partition(df, order, by, slices)
    slice_stats = sorted(
        partitioned.groupBy(_SLICE).agg(F.min(_SEQUENCE), F.count("*")).collect()
    )
    start_indices = list(
        itertools.accumulate((row_count for _, _, row_count in slice_stats), initial=0)
    )
    offsets = [
        (slice_id, start - min_sequence)
        for (slice_id, min_sequence, _), start in zip(
            slice_stats, start_indices, strict=False
        )
    ]
    joined = partitioned.join(
        F.broadcast(
            local_table(df.sparkSession, offsets, f"{_SLICE} int, _offset bigint")
        ),
        _SLICE,
    )
    indexed = joined.select(
        *df.columns, (F.col(_SEQUENCE) + F.col("_offset")).alias(name)
    )
    return (
        indexed.withColumn(size, F.lit(start_indices[-1]).cast("bigint"))
        if size
        else indexed
    )


def with_bounded_window(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    max_offset: int,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add window columns that use at most `max_offset` preceding or following rows.

    Rows are split into chunks that overlap by `max_offset`, and `build_columns` receives the ordered per-chunk window.
    """
    chunk_size = max(chunk_rows, max_offset)
    position = F.col("_position")
    chunk_ids = F.sequence(
        F.floor((position - max_offset) / chunk_size),
        F.floor((position + max_offset) / chunk_size),
    )
    chunked = with_row_index(df, order, by, name="_position").withColumn(
        "_chunk", F.explode(chunk_ids)
    )
    windowed = chunked.withColumns(
        dict(build_columns(Window.partitionBy(*by, "_chunk").orderBy(position)))
    )
    return windowed.filter(F.col("_chunk") == F.floor(position / chunk_size)).drop(
        "_position", "_chunk"
    )


def cumulative_sums(
    df: DataFrame,
    sums: Mapping[str, ColumnLike],
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums that skip nulls. The result is null for rows with a null value or a null grouping key."""
    with_sums = with_running_sums(
        df, {f"_{name}": value for name, value in sums.items()}, order, by
    )
    has_keys = all_of(F.col(key).isNotNull() for key in by)
    output_cols = {
        name: F.when(column(value).isNotNull() & has_keys, F.col(f"_{name}"))
        for name, value in sums.items()
    }
    return with_sums.withColumns(output_cols).drop(*[f"_{name}" for name in sums])


def with_difference(
    df: DataFrame,
    value: str,
    name: str,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    periods: int = 1,
) -> DataFrame:
    """Add the difference between `value` and its lag by `periods` rows."""
    return with_bounded_window(
        df,
        lambda window: {name: F.col(value) - F.lag(value, periods).over(window)},
        abs(periods),
        order,
        by,
    )


def with_rolling_mean(
    df: DataFrame,
    value: str,
    name: str,
    length: int,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the rolling mean over the last `length` rows, or null if fewer than `length` values are non-null."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - length, 0)
        return {
            name: F.when(
                F.count(value).over(rolling_window) == length,
                F.avg(value).over(rolling_window),
            )
        }

    return with_bounded_window(df, build_columns, length - 1, order, by)
