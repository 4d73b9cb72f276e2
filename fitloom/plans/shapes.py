"""Nonlinear model fitting jobs on points parsed from `file_lines`."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.parsing import DECIMAL
from fitloom.functions.scalars import all_finite, recode
from fitloom.operators.features.polynomial import monomials
from fitloom.operators.linear.curves import fit_curve
from fitloom.operators.linear.logistic import fit_strengths, score_strengths
from fitloom.operators.stats.charts import Axis, sample_curve, mesh_grid
from fitloom.operators.validation.examples import (
    last_digit_below,
    split_name,
    to_examples,
)
from fitloom.operators.validation.metrics import log_loss_of_margin, predicted_class
from fitloom.plans.catalog import job
from fitloom.runtime import local_table
from fitloom.sources.delimited import parse_numeric_records
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table


def _read_points(
    spark: SparkSession, data_dir: str, folder: str, **patterns: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "file_lines").filter(
        F.col("file_name").startswith(f"{folder}/")
    )
    points = parse_numeric_records(lines, patterns).filter(all_finite(patterns))
    return points.withColumn("id", F.xxhash64("file_name", "line_no"))


def wave(x, parameters, math=np):
    """Evaluate p1 * sin(p2 * x) + p2 * cos(p1 * x) on a NumPy array, or on a Spark column with `math=F`."""
    p1, p2 = parameters
    return p1 * math.sin(p2 * x) + p2 * math.cos(p1 * x)


@job
def nonlinear_curve_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the two parameters of `wave` to all points under `curves/` and write the fitted curve."""
    fit = fit_curve(
        _read_points(spark, data_dir, "curves", x=DECIMAL, y=DECIMAL),
        wave,
        start=(1.0, 0.2),
    )
    parameters = [None, None] if fit.parameters is None else fit.parameters.tolist()
    if fit.parameters is not None:
        Outputs(spark, output_dir).tables(
            fitted_curve=sample_curve(
                spark, Axis.linspace(-2, 3, 100), lambda x: wave(x, parameters, F)
            )
        )
    row = fit.point_count, *parameters, fit.squared_error
    return local_table(
        spark, [row], "point_count bigint, p1 double, p2 double, rss double"
    )


@job
def ring_polynomial_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit degree-6 polynomial logistic regression at three regularization strengths to show under- and overfitting."""
    c_labels = {0.01: "0.01", 1.0: "1", 10_000.0: "10000"}
    points = _read_points(spark, data_dir, "rings", x=DECIMAL, y=DECIMAL, label="[01]")
    features = F.array(*monomials(["x", "y"], degree=6))
    examples = to_examples(
        points, "id", features, "label", is_test=last_digit_below("line_no", 3)
    )
    models = fit_strengths(examples, list(c_labels))
    c_value = recode("c", c_labels).alias("c_value")

    axis = Axis.linspace(-0.8, 1.1, 100)
    grid = score_strengths(
        mesh_grid(spark, axis, axis).withColumn("features", features), models
    )
    Outputs(spark, output_dir).tables(
        decision_values=grid.select(c_value, "x", "y", "margin").toDF(
            "c_value", "x1", "x2", "decision_value"
        )
    )

    return (
        score_strengths(examples, models)
        .groupBy(c_value, split_name())
        .agg(
            F.count("*").alias("row_count"),
            F.avg((predicted_class() == F.col("label")).cast("int")).alias("accuracy"),
            F.avg(log_loss_of_margin("margin", "label")).alias("log_loss"),
        )
    )
