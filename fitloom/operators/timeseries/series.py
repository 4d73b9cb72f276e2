"""Build monthly series from raw reports and analyse them with window functions.

A series has at most one row per calendar month of the years 1 to 9999, however many reports it has. This bound makes
it safe to process a whole series in one window partition or task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.parsing import parse_month
from fitloom.functions.scalars import safe_log

SEASONAL_PERIOD = 12

_ZERO_TOLERANCE = 1e-6


def latest_monthly_values(reports: DataFrame) -> DataFrame:
    """Return (series_id, month_start, units) from the latest report per series and month.

    Months that cannot be parsed, or whose latest report has null units, are dropped.
    """
    parsed = reports.withColumn("month_start", parse_month("sales_month")).dropna(
        subset=["month_start"]
    )
    latest = parsed.groupBy("series_id", "month_start").agg(
        F.max_by("units", "reported_at").alias("units")
    )
    return latest.dropna(subset=["units"])


def log_values(monthly: DataFrame) -> DataFrame:
    """Keep the months with positive units and add `log_units`."""
    return monthly.filter(F.col("units") > 0).withColumn("log_units", safe_log("units"))


def with_diff_and_moving_avg(log_series: DataFrame) -> DataFrame:
    """Add the change since the series' previous value (`log_diff`) and the mean of the two (`moving_avg`)."""
    value = F.col("log_units")
    previous = F.lag(value).over(Window.partitionBy("series_id").orderBy("month_start"))
    return log_series.withColumns(
        {"log_diff": value - previous, "moving_avg": (value + previous) / 2}
    )


def decompose(monthly: DataFrame) -> DataFrame:
    """Add the additive `trend`, `seasonal` and `residual` components, with one shuffle by series.

    The trend is the centred twelve-month moving average and requires all 13 months in its window. The seasonal
    component is the mean detrended value per month of the year, centred to sum to 0, and requires all twelve means.
    """
    series_window = Window.partitionBy("series_id")
    units = F.col("units").cast("double")
    time_window = series_window.orderBy(
        F.year("month_start") * SEASONAL_PERIOD + F.month("month_start")
    )
    outer, inner = (
        time_window.rangeBetween(-radius, radius)
        for radius in (SEASONAL_PERIOD // 2, SEASONAL_PERIOD // 2 - 1)
    )
    centred_mean = (F.sum(units).over(outer) + F.sum(units).over(inner)) / (
        2 * SEASONAL_PERIOD
    )
    with_trend = monthly.withColumn(
        "trend", F.when(F.count(units).over(outer) == SEASONAL_PERIOD + 1, centred_mean)
    )

    month_window = series_window.orderBy(F.month("month_start")).rangeBetween(0, 0)
    detrended = units - F.col("trend")
    with_month_stats = with_trend.withColumns(
        {
            "month_mean": F.avg(detrended).over(month_window),
            "month_count": F.count(detrended).over(month_window),
        }
    )
    # Weight each row by 1 / month_count so that every month of the year counts once.
    weight = F.when(detrended.isNotNull(), 1 / F.col("month_count"))
    has_every_month = F.round(F.sum(weight).over(series_window)) == SEASONAL_PERIOD
    seasonal = F.when(
        has_every_month,
        F.col("month_mean")
        - F.sum(weight * detrended).over(series_window) / SEASONAL_PERIOD,
    )
    components = {
        "trend": F.col("trend"),
        "seasonal": F.col("seasonal"),
        "residual": detrended - F.col("seasonal"),
    }
    component_cols = [
        _snap_to_zero(component).alias(name) for name, component in components.items()
    ]
    return with_month_stats.withColumn("seasonal", seasonal).select(
        *monthly.columns, *component_cols
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)


def _month_offsets(months: pa.ListScalar) -> np.ndarray:
    epoch_months = (
        months.values.to_numpy(zero_copy_only=False).astype("datetime64[M]").astype(int)
    )
    return epoch_months - epoch_months[0]


def apply_per_series(
    log_series: DataFrame,
    analyse: Callable[..., Iterable[list[Mapping[str, Any]]]],
    schema: str,
    min_length: int,
    derived: Mapping[str, Column] | None = None,
    with_times: bool = False,
) -> DataFrame:
    """Run an analysis on every log series of at least `min_length` values, skipping missing months.

    `analyse` receives a batch of series, so that it can vectorise across them, and returns a list of rows matching
    `schema` for each. The result also has `series_id` and any `derived` columns, which may reference `months`.
    With `with_times`, `analyse` also receives each value's month offset from the first, so it can detect gaps.
    """
    sorted_points = F.sort_array(F.collect_list(F.struct("month_start", "log_units")))
    spark = log_series.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    grouped = log_series.repartition(num_partitions, "series_id").groupBy("series_id")
    series = grouped.agg(
        sorted_points["month_start"].alias("months"),
        sorted_points["log_units"].alias("values"),
    )
    result_type = pa.list_(pa.struct(to_arrow_schema(StructType.fromDDL(schema))))

    def analyse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [entry.values.to_numpy() for entry in batch["values"]]
            results = (
                analyse(values, list(map(_month_offsets, batch["months"])))
                if with_times
                else analyse(values)
            )
            yield batch.drop_columns("values").append_column(
                "found", pa.array(list(results), result_type)
            )

    eligible = series.filter(F.size("values") >= min_length)
    analysed = eligible.mapInArrow(
        analyse_batches,
        f"series_id bigint, months array<date>, found array<struct<{schema}>>",
    )
    return (
        analysed.select("series_id", "months", F.inline("found"))
        .withColumns(dict(derived or {}))
        .drop("months")
    )
