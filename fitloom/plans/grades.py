"""Regression and classification jobs that predict test results from hours studied."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import is_finite
from fitloom.operators.features.chain import Chain, LeastSquares, Powers
from fitloom.operators.features.polynomial import powers
from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.linalg.factor import factorize
from fitloom.operators.linear.glm import FAMILIES, GlmFit, WaldTest, fit_glms
from fitloom.operators.linear.least_squares import (
    fit_line,
    lasso,
    line_report,
    polynomial_fits,
    ridge,
)
from fitloom.operators.linear.logistic import fit_strengths, score_strengths
from fitloom.operators.validation import metrics
from fitloom.operators.validation.examples import last_digit_below, to_examples
from fitloom.plans.catalog import job
from fitloom.runtime import local_table
from fitloom.sources.delimited import write_delimited
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

HOURS, GRADE = "hours_studied", "test_grade"
EXAMPLE_HOURS = 6
OUTLIER = (5.0, 100)


def _read_graded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "study_records")
    return records.filter(is_finite(HOURS) & F.col(GRADE).isNotNull()).select(
        "record_id", HOURS, GRADE
    )


def _read_pass_fail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "study_records")
    return records.filter(is_finite(HOURS) & F.col("passed").isin(0, 1)).select(
        "record_id", HOURS, "passed"
    )


@job
def grade_regression_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress grade on hours and return each record's prediction and its total and explained sum-of-squares terms."""
    records = _read_graded_records(spark, data_dir)
    model = fit_line(records, HOURS, GRADE)
    mean = records.agg(F.avg(GRADE)).first()[0]
    predicted = model.of([HOURS])
    squared_deviations = {
        "sst": (F.col(GRADE) - mean) ** 2,
        "ssr": (predicted - mean) ** 2,
    }
    predictions = records.withColumns({"predicted": predicted, **squared_deviations})

    outputs = Outputs(spark, output_dir)
    write_delimited(predictions, outputs.path("predictions"), mode="overwrite")
    errors = predictions.agg(*metrics.regression_errors(GRADE, "predicted")).first()
    outputs.figures(
        "fit", intercept=model.intercept, slope=model.weights[0], **errors.asDict()
    )
    return predictions


@job
def grade_outlier_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear fit and its errors with and without a single outlier (a grade of 100 at five hours)."""
    base = _read_graded_records(spark, data_dir).select(HOURS, GRADE)
    variants = {
        "plain": base,
        "with_outlier": base.union(local_table(spark, [OUTLIER], base.schema)),
    }
    reports = [
        line_report(df, HOURS, GRADE).withColumn("variant", F.lit(name))
        for name, df in variants.items()
    ]
    grade_at_6 = (F.col("intercept") + F.col("slope") * EXAMPLE_HOURS).alias(
        "grade_at_6"
    )
    return union_by_name(*reports).select(
        "variant", "row_count", "intercept", "slope", grade_at_6, "r2", "mae", "rmse"
    )


@job
def grade_polynomial_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare polynomial regressions of grade on hours for degrees one to five."""
    rows = []
    for degree, (polynomial, fit) in enumerate(
        polynomial_fits(_read_graded_records(spark, data_dir), HOURS, GRADE, 5), 1
    ):
        coefs = polynomial.convert().coef
        rows.append(
            (
                degree,
                np.pad(coefs, (0, degree + 1 - len(coefs))),
                polynomial(EXAMPLE_HOURS),
                fit.rmse,
                fit.r2,
            )
        )
    return local_table(
        spark,
        rows,
        "degree int, coefficients array<double>, grade_at_6 double, rmse double, r2 double",
    )


@job
def grade_curve_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a cubic regression pipeline, then predict each record's grade from hours studied."""
    fit_expansion = partial(Powers.fit, column=HOURS, degree=3)
    fit_regression = partial(
        LeastSquares.fit, target=GRADE, regressors=list(powers(HOURS, 3))
    )
    model = Chain.fit(
        _read_graded_records(spark, data_dir), fit_expansion, fit_regression
    )
    model.save(spark, Outputs(spark, output_dir).path("model.json"))
    scored = model.transform(read_table(spark, data_dir, "study_records"))
    return scored.select(
        "record_id",
        GRADE,
        "predicted",
        F.lit(model.stages[-1].r2).cast("double").alias("r2"),
    )


@job
def grade_ridge_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge and lasso regressions on degree-49 polynomial features, and compare training and test errors."""
    records = _read_graded_records(spark, data_dir)
    is_test = last_digit_below("record_id", 2)
    terms = powers(
        F.col(HOURS) / (records.agg(F.max(F.abs(HOURS))).first()[0] or 1.0), 49
    )
    factor = factorize(records.filter(~is_test), {**terms, GRADE: GRADE})
    fits = {
        method.__name__: method(factor, GRADE, list(terms), alpha=0.001)
        for method in (ridge, lasso)
    }

    predictions = records.withColumns(
        {name: model.of(list(terms.values())) for name, (model, _) in fits.items()}
    )
    targets = F.when(~is_test, F.col(GRADE)), F.when(is_test, F.col(GRADE))
    errors = predictions.agg(
        *[
            F.array(
                *[
                    F.struct(*metrics.regression_errors(target, name))
                    for target in targets
                ]
            )
            for name in fits
        ]
    )
    rows = [
        (
            name,
            model.intercept,
            model.weights,
            objective,
            train.mae,
            train.rmse,
            test.mae,
            test.rmse,
        )
        for (name, (model, objective)), (train, test) in zip(
            fits.items(), errors.first(), strict=True
        )
    ]
    metrics_ddl = (
        "train_mae double, train_rmse double, test_mae double, test_rmse double"
    )
    return local_table(
        spark,
        rows,
        f"method string, intercept double, weights array<double>, objective double, {metrics_ddl}",
    )


def _fit_glm_families(spark: SparkSession, data_dir: str) -> dict[str, GlmFit]:
    targets = {
        family: "passed" if family == "binomial" else GRADE for family in FAMILIES
    }
    return fit_glms(
        read_table(spark, data_dir, "study_records"), "record_id", [HOURS], targets
    )


@job
def grade_glm_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six GLM families on hours studied. The target is `passed` for the binomial family and grade for the rest."""
    rows = [
        (
            family,
            fit.row_count,
            fit.model and fit.model.intercept,
            fit.model and fit.model.weights[0],
            fit.deviance,
        )
        for family, fit in _fit_glm_families(spark, data_dir).items()
    ]
    return local_table(
        spark,
        rows,
        "family string, row_count bigint, intercept double, slope double, deviance double",
    )


@job
def grade_glm_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Wald tests on the coefficients of the six GLMs: standard errors, p-values and 95% confidence intervals."""
    rows = [
        (family, term, *test)
        for family, fit in _fit_glm_families(spark, data_dir).items()
        for term, test in zip(("intercept", "slope"), fit.tests(), strict=False)
    ]
    stats_ddl = ", ".join(f"{name} double" for name in WaldTest._fields)
    return local_table(spark, rows, f"family string, term string, {stats_ddl}")


@job
def pass_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit logistic regressions of `passed` on hours at four penalty strengths; report odds ratio, accuracy and AUC."""
    examples = to_examples(
        _read_pass_fail_records(spark, data_dir), "record_id", [HOURS], "passed"
    )
    models = fit_strengths(examples, [1, 10, 100, 1000])
    scores = score_strengths(examples, models)
    reports = metrics.classification_reports(
        scores.filter(F.col("c") == 1), "label", metrics.predicted_class()
    )
    Outputs(spark, output_dir).reports(**reports)

    rows = [
        (c, model.intercept, model.weights[0], math.exp(model.weights[0]))
        for c, model in models.items()
    ]
    coefs = local_table(
        spark, rows, "c_value int, intercept double, slope double, odds_ratio double"
    )
    evaluation = metrics.binary_metrics(scores, ["c"], ["accuracy", "auc"])
    return evaluation.join(F.broadcast(coefs), F.col("c") == F.col("c_value")).select(
        *coefs.columns, "accuracy", "auc"
    )


@job
def pass_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify by thresholding a linear fit at 0.5, and return the confusion matrix and classification report."""
    records = _read_pass_fail_records(spark, data_dir)
    predicted = (fit_line(records, HOURS, "passed").of([HOURS]) >= 0.5).cast("int")
    counts = {
        (row.actual, row.predicted): row.row_count
        for row in metrics.confusion_matrix(records, "passed", predicted).collect()
    }
    cells = [
        (str(y_true), str(y_pred), counts.get((y_true, y_pred), 0))
        for y_true in (0, 1)
        for y_pred in (0, 1)
    ]
    confusion = local_table(
        spark, cells, "actual string, predicted string, row_count bigint"
    )

    pivoted = (
        confusion.groupBy("actual").pivot("predicted", ["0", "1"]).sum("row_count")
    )
    prediction_counts = pivoted.toDF("label", "predicted_0", "predicted_1")
    class_metrics = metrics.class_report(confusion).join(prediction_counts, "label")
    report = union_by_name(class_metrics, metrics.class_averages(class_metrics))
    return report.select(
        "label", "support", "predicted_0", "predicted_1", "precision", "recall", "f1"
    )
