"""Column summaries with exact or approximate quartiles, and correlation matrices."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.scalars import finite_or_null
from fitloom.operators.frames.grouping import to_long
from fitloom.operators.frames.ordering import with_running_sums
from fitloom.operators.frames.sets import union_by_name
from fitloom.runtime import local_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def distributions(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Build a ranked frequency table of each column's finite values, both overall and per non-null group of `by`.

    Each row has `measure`, the group (null for the whole table), `value`, its `frequency`, the cumulative frequency
    (`rank`), and the distribution's `size` and `total`. The row with a null value holds the missing value count.
    Spark's exact `percentile` would hold all of a group's distinct values in one task; this table stays distributed.
    """
    group_cols = [by] if by else []
    counts = (
        to_long(df, columns, group_cols)
        .groupBy("measure", *group_cols, "value")
        .agg(F.count("*").alias("frequency"))
    )
    if by:
        counts = counts.withColumn(
            by, F.explode(F.array_distinct(F.array(by, F.lit(None))))
        )
    default_null_counts = local_table(
        df.sparkSession,
        [(name, 0) for name in columns],
        "measure string, frequency bigint",
    )
    counts = (
        union_by_name(counts, default_null_counts)
        .groupBy("measure", *group_cols, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )

    value = F.col("value")
    frequency = F.col("frequency")
    sums = {
        "rank": F.when(value.isNotNull(), frequency).otherwise(0),
        "sum": F.coalesce(value * frequency, F.lit(0.0)),
    }
    ranked = with_running_sums(
        counts, sums, [value.asc_nulls_first()], ["measure", *group_cols], totals=True
    )
    return ranked.withColumnsRenamed(
        {"rank_overall": "size", "sum_overall": "total"}
    ).drop("sum")


def quantile(probability: float) -> Column:
    """Return a quantile aggregate over `distributions` output, linearly interpolated at position p * (n - 1)."""
    position = probability * (F.col("size") - 1)
    lower, upper = (
        F.min(F.when(F.col("rank") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.first(position - F.floor(position))


def describe(df: DataFrame, columns: Sequence[str], by: str | None = None) -> DataFrame:
    """Compute each column's counts, sum, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    value = F.col("value")
    frequency = F.col("frequency")
    size = F.first("size")
    mean = F.try_divide("total", "size")
    sum_of_squares = F.when(
        F.count(value) > 1, F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    grouped = distributions(df, columns, by).groupBy("measure", *([by] if by else []))
    return grouped.agg(
        size.alias("value_count"),
        (F.sum(frequency) - size).alias("missing_count"),
        F.count(value).alias("distinct_count"),
        F.first("total").alias("total"),
        F.first(mean).alias("mean"),
        F.when(size > 1, F.sqrt(F.try_divide(sum_of_squares, size - 1))).alias("std"),
        F.min(value).alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )


def approximate_profile(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute each column's exact count, min and max, with approximate quartiles and distinct count.

    Runs in one scan and shuffles only sketches. Each quartile is a value from the column whose rank is off by at most
    `rank_error` times the count.
    """

    def profile_column(name: str) -> Column:
        value = finite_or_null(F.col(name).cast("double")) + 0.0
        quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        hll_sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            *[
                quartiles[position].alias(quartile)
                for position, quartile in enumerate(QUARTILES)
            ],
            F.max(value).alias("max_value"),
            F.hll_sketch_estimate(hll_sketch).alias("distinct_count"),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute sample covariance and Pearson correlation for every ordered column pair, using pairwise-complete rows."""
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    points = [
        F.struct(
            finite_or_null(a).cast("double").alias("x"),
            finite_or_null(b).cast("double").alias("y"),
        )
        for a, b in pairs
    ]
    complete_pairs = (
        df.select(F.posexplode(F.array(*points))).select("pos", "col.*").dropna()
    )

    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    pair_stats = complete_pairs.groupBy("pos").agg(
        F.count("*").alias("pair_count"),
        F.when(both_vary, F.covar_samp("x", "y"))
        .when(F.count("*") > 1, 0.0)
        .alias("covariance"),
        F.when(both_vary, F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))).alias(
            "correlation"
        ),
    )

    entries = [
        (position, *names)
        for position, pair in enumerate(pairs)
        for names in sorted({pair, pair[::-1]})
    ]
    matrix = local_table(
        df.sparkSession, entries, "pos int, measure_a string, measure_b string"
    )
    return (
        matrix.join(F.broadcast(pair_stats), "pos", "left")
        .fillna({"pair_count": 0})
        .drop("pos")
    )
