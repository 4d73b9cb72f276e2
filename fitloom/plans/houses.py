"""House price regression: categorical encoding, feature selection and diagnostics. No model has an intercept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.base import all_of
from fitloom.operators.features.encoding import (
    binary_flag,
    dummy_array,
    dummy_columns,
    with_codes,
)
from fitloom.operators.frames.missing import is_complete
from fitloom.operators.linalg.factor import factorize, factorize_parts
from fitloom.operators.linear import diagnostics
from fitloom.operators.linear.least_squares import Regression, fit_regression
from fitloom.operators.validation.examples import last_digit_below
from fitloom.operators.validation.metrics import regression_errors
from fitloom.plans.catalog import job
from fitloom.runtime import local_table
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

FLAGS = ("driveway", "recroom", "fullbase", "gashw", "airco", "prefarea")
STORIES = ("one", "two", "three", "four")
CANDIDATE_REGRESSORS = (
    "lotsize",
    "bedrooms",
    "bathrms",
    "garagepl",
    *FLAGS,
    "stories_one",
    "stories_two",
    "stories_three",
)
REGRESSORS = tuple(
    name
    for name in CANDIDATE_REGRESSORS
    if name not in ("bedrooms", "recroom", "stories_two")
)
MIN_P_VALUE = 1e-12


def _rejection_reason(houses: DataFrame) -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    return (
        F.when(~is_complete(houses), "missing value")
        .when(~all_of(binary_flag(flag).isNotNull() for flag in FLAGS), "invalid flag")
        .when(~F.col("stories").isin(*STORIES), "invalid stories")
    )


def _encode_houses(houses: DataFrame) -> DataFrame:
    """Return valid houses with flags encoded as 0/1 and `stories` dummy-encoded, using 'four' as the baseline."""
    encodings = {flag: binary_flag(flag) for flag in FLAGS} | dummy_columns(
        "stories", STORIES[:-1], "stories"
    )
    return houses.filter(_rejection_reason(houses).isNull()).withColumns(encodings)


@job
def house_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode `stories` as category codes and dummy variables, and the yes/no flags as 0/1 values."""
    return with_codes(
        read_table(spark, data_dir, "houses"), "stories", "house_id"
    ).select(
        "house_id",
        "sorted_code",
        "appearance_code",
        dummy_array().alias("dummies"),
        dummy_array(drop_first=True).alias("dummies_drop_first"),
        F.array(*map(binary_flag, FLAGS)).alias("flag_codes"),
    )


@job
def house_vif_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collinear regressors by iteratively dropping the one with the highest variance inflation factor (VIF)."""
    factor = factorize(
        _encode_houses(read_table(spark, data_dir, "houses")), CANDIDATE_REGRESSORS
    )
    history = diagnostics.eliminate_collinear(factor, CANDIDATE_REGRESSORS)
    return local_table(
        spark, history, "round_no int, variable string, vif double, dropped boolean"
    )


def _evaluate_fits(
    houses: DataFrame, fits: Mapping[str, Regression], is_test: Column
) -> dict:
    """Compute each model's error metrics on the training, test and full datasets in a single pass."""
    prices = {
        "train": F.when(~is_test, F.col("price")),
        "test": F.when(is_test, F.col("price")),
        "all": F.col("price"),
    }
    metric_exprs = [
        F.struct(
            *[
                F.struct(*regression_errors(price, name)).alias(split)
                for split, price in prices.items()
            ]
        ).alias(name)
        for name in fits
    ]
    predictions = houses.withColumns(
        {name: fit.predicted() for name, fit in fits.items()}
    )
    return predictions.agg(*metric_exprs).first().asDict(recursive=True)


@job
def house_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop collinear and then insignificant variables, refit, and report the coefficients and test errors."""
    houses = read_table(spark, data_dir, "houses")
    is_test = last_digit_below("house_id", 2)
    encoded = _encode_houses(houses)
    columns = [*CANDIDATE_REGRESSORS, "price"]
    training, test = factorize_parts(encoded, columns, is_test, 2)

    collinear = {
        step.variable: step.vif
        for step in diagnostics.eliminate_collinear(
            training + test, CANDIDATE_REGRESSORS
        )
        if step.dropped
    }
    initial = fit_regression(
        training,
        "price",
        [name for name in CANDIDATE_REGRESSORS if name not in collinear],
    )
    insignificant = diagnostics.insignificant_regressors(initial)
    final = fit_regression(
        training,
        "price",
        [name for name in initial.regressors if name not in insignificant],
    )
    errors = _evaluate_fits(
        encoded, {"first_fit": initial, "final_fit": final}, is_test
    )

    outputs = Outputs(spark, output_dir)
    outputs.reports(
        validation=houses.groupBy(
            F.coalesce(_rejection_reason(houses), F.lit("used")).alias("status")
        ).count()
    )
    outputs.figures(
        "correlations", columns=columns, matrix=(training + test).correlations(columns)
    )
    outputs.figures(
        "dropped_variables",
        collinear_with_vif=collinear,
        insignificant_with_p_value=insignificant,
    )
    outputs.figures("errors", **errors)

    fit_metrics = (
        final.r2,
        final.adjusted_r2,
        errors["final_fit"]["test"]["mae"],
        errors["final_fit"]["test"]["rmse"],
    )
    rows = [
        (
            name,
            coefficient,
            std_error,
            t,
            0.0 if p is not None and p < MIN_P_VALUE else p,
            *fit_metrics,
        )
        for (name, (std_error, t, p)), coefficient in zip(
            final.significance().items(), final.coefficients, strict=True
        )
    ]
    stat_cols = (
        "coefficient",
        "std_error",
        "t_value",
        "p_value",
        "r2",
        "adj_r2",
        "test_mae",
        "test_rmse",
    )
    return local_table(
        spark,
        rows,
        ", ".join(["variable string", *(f"{name} double" for name in stat_cols)]),
    )


@job
def house_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual, leverage and Bonferroni outlier test for each house."""
    residuals = diagnostics.with_residual_diagnostics(
        _encode_houses(read_table(spark, data_dir, "houses")), "price", REGRESSORS
    )
    return residuals.select(
        "house_id", "fitted", "residual", "leverage", "studentized", "is_outlier"
    )


@job
def house_partial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partial regression plot points for each regressor, to check whether its effect on price is linear."""
    points = diagnostics.partial_residuals(
        _encode_houses(read_table(spark, data_dir, "houses")),
        "house_id",
        "price",
        REGRESSORS,
    )
    return points.withColumnRenamed("target_residual", "price_residual")
