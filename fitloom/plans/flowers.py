"""Exploratory analysis of the four measures in `flowers`: summary statistics, chart data, scaling and PCA."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import all_finite, finite_or_null
from fitloom.operators.features.pca import principal_components
from fitloom.operators.features.scaling import FeatureStatistics
from fitloom.operators.frames.columns import describe_schema
from fitloom.operators.frames.grouping import transpose, value_counts
from fitloom.operators.frames.missing import nan_to_null
from fitloom.operators.frames.ordering import with_row_index
from fitloom.operators.frames.rows import sample_rows
from fitloom.operators.stats import charts, summary
from fitloom.plans.catalog import job
from fitloom.runtime import local_table, materialize
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
PETALS = ("petal_length", "petal_width")


def read_valid_flowers(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Read `flowers`, keeping only rows where all the given measures are finite."""
    return read_table(spark, data_dir, "flowers").filter(all_finite(measures))


@job
def flower_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each measure's counts, mean, stddev and exact quartiles, per species and overall (null species)."""
    flowers = read_table(spark, data_dir, "flowers")
    Outputs(spark, output_dir).reports(schema=describe_schema(flowers))
    return summary.describe(flowers, MEASURES, by="species")


@job
def species_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each species to check for class imbalance."""
    return value_counts(read_table(spark, data_dir, "flowers"), ["species"])


@job
def species_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each measure (rows) by species (columns) to show which measures separate the species."""
    by_species = read_table(spark, data_dir, "flowers").groupBy("species")
    return transpose(
        materialize(
            by_species.agg(
                *[F.avg(finite_or_null(name)).alias(name) for name in MEASURES]
            )
        ),
        "species",
    )


@job
def flower_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of every pair of measures."""
    return summary.correlation_matrix(read_table(spark, data_dir, "flowers"), MEASURES)


@job
def flower_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each measure and a normal curve with the same mean and standard deviation."""
    return charts.histograms(read_table(spark, data_dir, "flowers"), MEASURES)


@job
def flower_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure, per species and overall (null species)."""
    return charts.boxplots(
        read_table(spark, data_dir, "flowers"), MEASURES, by="species"
    )


@job
def flower_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter matrix points for a reproducible sample, capped at 1,000 flowers to keep the plot readable."""
    sample = sample_rows(
        read_valid_flowers(spark, data_dir), "flower_id", 1_000, seed=0
    )
    return charts.scatter_points(sample, MEASURES).select(
        "flower_id", "x_measure", "y_measure", "x", "y", "species"
    )


@job
def flower_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the petal measures both standardised (z-scores) and min-max scaled to [0, 1]."""
    flowers = read_table(spark, data_dir, "flowers")
    raw_stats = FeatureStatistics.of(flowers, F.array(*PETALS), len(PETALS))
    standard_scaler = raw_stats.standard()
    min_max_scaler = raw_stats.min_max()
    Outputs(spark, output_dir).figures(
        "scaling",
        measures=PETALS,
        before=vars(raw_stats),
        standardized=vars(raw_stats.after(standard_scaler)),
        min_max=vars(raw_stats.after(min_max_scaler)),
    )
    scaled = flowers.select(
        "flower_id", *standard_scaler.columns(PETALS), *min_max_scaler.columns(PETALS)
    )
    return scaled.toDF("flower_id", "length_z", "width_z", "length_unit", "width_unit")


@job
def flower_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the standardised measures with their explained variance."""
    pca = principal_components(
        read_valid_flowers(spark, data_dir), MEASURES, standardize=True
    )
    total, rows = pca.eigenvalues.sum(), []
    for component, (variance, cumulative, axis) in enumerate(
        zip(pca.eigenvalues, np.cumsum(pca.eigenvalues), pca.axes, strict=True), 1
    ):
        rows.append(
            (
                component,
                variance,
                *(100 * x / total if total else None for x in (variance, cumulative)),
                *axis,
            )
        )
    stats_ddl = ", ".join(
        f"{name} double"
        for name in ("eigenvalue", "explained_pct", "cumulative_pct", *MEASURES)
    )
    return local_table(
        spark, rows if pca.row_count > 1 else [], f"component int, {stats_ddl}"
    )


@job
def flower_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each flower onto the first three principal components of the unscaled measures."""
    flowers = read_valid_flowers(spark, data_dir)
    scores = principal_components(flowers, MEASURES, standardize=False).project(3)
    return flowers.select(
        "flower_id",
        "species",
        *[score.alias(f"pc{component}") for component, score in enumerate(scores, 1)],
    )


@job
def flower_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index flowers sorted by species and sepal length, and flag the head, the tail, a slice and selected indices."""
    keys = ["species", "sepal_length", "flower_id"]
    flowers = nan_to_null(read_table(spark, data_dir, "flowers").select(*keys))
    index = F.col("row_index")
    return with_row_index(
        flowers, [F.asc_nulls_last(key) for key in keys], name="row_index", size="rows"
    ).select(
        "flower_id",
        index,
        (index < 5).alias("in_head"),
        (index >= F.col("rows") - 5).alias("in_tail"),
        (index < 3).alias("in_slice"),
        index.isin(1, 2, 4).alias("is_picked"),
    )
