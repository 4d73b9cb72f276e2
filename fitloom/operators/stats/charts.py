"""Compute the data for histograms, box plots, bar and pie charts, scatter matrices and curves, without rendering."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.base import index_range
from fitloom.functions.scalars import normal_density
from fitloom.operators.frames.grouping import to_long, value_counts
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.ordering import with_row_index, with_running_sums
from fitloom.operators.stats.summary import QUARTILES, distributions, quantile
from fitloom.runtime import local_table, materialize

# Prevents floating-point error from moving a value that lies on a boundary to the wrong side.
EDGE_TOLERANCE = 1e-9


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins, with densities and a normal fit."""
    values = to_long(df, columns).dropna()
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    stats = values.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        ((F.max("value") - F.min("value") + 2 * padding) / bins).alias("width"),
        F.count("*").alias("size"),
        F.avg("value").alias("mean"),
        F.when(padding == 0, F.stddev_pop("value")).alias("deviation"),
    )
    stats = local_table(df.sparkSession, stats.collect(), stats.schema)

    low, width = F.col("low"), F.col("width")
    bin_index = F.least(
        F.floor((F.col("value") - low) / width + EDGE_TOLERANCE), F.lit(bins - 1)
    ).cast("int")
    counts = (
        values.join(F.broadcast(stats), "measure")
        .groupBy("measure", bin_index.alias("bin"))
        .count()
    )

    start = low + F.col("bin") * width
    count = F.coalesce("count", F.lit(0))
    all_bins = stats.withColumn("bin", F.explode(index_range(bins)))
    return all_bins.join(F.broadcast(counts), ["measure", "bin"], "left").select(
        "measure",
        "bin",
        start.alias("bin_start"),
        (start + width).alias("bin_end"),
        count.alias("value_count"),
        (count / (F.col("size") * width)).alias("density"),
        normal_density(start + width / 2, "mean", "deviation").alias("normal_density"),
    )


def boxplots(
    df: DataFrame, columns: Sequence[str], by: str | None = None, whisker: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each column, both overall and for each group of `by`."""
    keys = ["measure", *([by] if by else [])]
    values = distributions(df, columns, by).dropna(subset=["value"])
    quartiles = materialize(
        values.groupBy(*keys).agg(
            *[quantile(p).alias(name) for name, p in QUARTILES.items()]
        )
    )

    value = F.col("value")
    max_whisker_length = whisker * (F.col("q3") - F.col("q1")) + EDGE_TOLERANCE
    is_low_outlier = value < F.col("q1") - max_whisker_length
    is_high_outlier = value > F.col("q3") + max_whisker_length
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        lookup_join(values, quartiles, keys, null_safe=True)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.least(F.min(inlier_value), "q1").alias("low_whisker"),
            F.greatest(F.max(inlier_value), "q3").alias("high_whisker"),
            F.sum(F.when(is_low_outlier, F.col("frequency")).otherwise(0)).alias(
                "low_outliers"
            ),
            F.sum(F.when(is_high_outlier, F.col("frequency")).otherwise(0)).alias(
                "high_outliers"
            ),
        )
    )


def bar_shares(df: DataFrame, label: str, series: str) -> DataFrame:
    """Count rows per bar (`label`) and segment (`series`) for grouped bar, stacked bar and pie charts.

    `stack_base` is the segment's starting offset within its bar, and `label_rank` ranks bars by descending total.
    """
    counts = value_counts(df, [label, series])
    label_totals = counts.groupBy(label).agg(F.sum("value_count").alias("height"))
    ranks = with_row_index(label_totals, [F.desc("height"), label])
    stacked = with_running_sums(counts, {"top": "value_count"}, [series], [label])
    return lookup_join(stacked, ranks, [label]).select(
        label,
        series,
        "value_count",
        (F.col("top") - F.col("value_count")).alias("stack_base"),
        (100 * F.col("value_count") / F.col("height")).alias("pct_of_label"),
        (100 * F.col("share")).alias("pct_of_all"),
        (F.col("position") + 1).cast("int").alias("label_rank"),
    )


def scatter_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one (x_measure, y_measure, x, y) row per scatter matrix panel, keeping other columns."""
    panels = [
        F.struct(
            F.lit(x).alias("x_measure"),
            F.lit(y).alias("y_measure"),
            F.col(x).alias("x"),
            F.col(y).alias("y"),
        )
        for x, y in itertools.combinations(columns, 2)
    ]
    return df.select("*", F.inline(F.array(*panels))).drop(*columns)


@dataclass(frozen=True)
class Axis:
    """An axis of `count` evenly spaced values."""

    start: float
    step: float
    count: int

    @classmethod
    def linspace(cls, start: float, stop: float, count: int) -> Axis:
        """Create an axis of `count` values from `start` to `stop`, inclusive."""
        return cls(start, (stop - start) / max(count - 1, 1), count)

    @classmethod
    def arange(cls, start: float, stop: float, step: float) -> Axis:
        """Create an axis of the values start + step * i that are less than `stop`."""
        count = max(math.ceil((stop - start) / step) + 1, 0)
        while count and start + step * (count - 1) >= stop:
            count -= 1
        return cls(start, step, count)

    def at(self, index: Column) -> Column:
        """Return the axis value at `index`."""
        return float(self.start) + float(self.step) * index


def sample_curve(
    spark: SparkSession, axis: Axis, function: Callable[[Column], Column]
) -> DataFrame:
    """Evaluate a function along an axis and return the (x, y) points."""
    x = axis.at(F.col("id"))
    return spark.range(axis.count).select(x.alias("x"), function(x).alias("y"))


def mesh_grid(spark: SparkSession, x_axis: Axis, y_axis: Axis) -> DataFrame:
    """Generate all grid points as (id, x_index, y_index, x, y), in parallel and without a cross join."""
    num_columns = max(y_axis.count, 1)
    x_index = F.floor(F.col("id") / num_columns).cast("int")
    y_index = (F.col("id") % num_columns).cast("int")
    return spark.range(x_axis.count * y_axis.count).withColumns(
        {
            "x_index": x_index,
            "y_index": y_index,
            "x": x_axis.at(x_index),
            "y": y_axis.at(y_index),
        }
    )
