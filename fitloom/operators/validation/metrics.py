"""Exact classification and regression metrics. `by` lists the columns to group by, such as a split or a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column
from fitloom.functions.scalars import safe_divide
from fitloom.operators.frames.ordering import with_running_sums
from fitloom.runtime import collect_bounded, local_table

MAX_CONFUSION_CELLS = 1 << 20

_CLASS_SCORES = ("precision", "recall", "f1")


def predicted_class(probability: ColumnLike = "probability") -> Column:
    """Return 1 where the probability exceeds 0.5, otherwise 0."""
    return (column(probability) > 0.5).cast("int")


def class_distribution(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the `row_count` and proportion (`share`) of each class."""
    counts = df.groupBy(*by, label).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy(*by))
    )


def confusion_matrix(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` for each observed pair of `actual` and `predicted` classes."""
    classes = column(actual).alias("actual"), column(predicted).alias("predicted")
    return df.groupBy(*by, *classes).agg(F.count("*").alias("row_count"))


def _correct_count() -> Column:
    return F.when(F.col("actual") == F.col("predicted"), F.col("row_count")).otherwise(
        0
    )


def accuracy(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correctly classified rows from a `confusion_matrix`."""
    total = F.sum("row_count")
    return confusion.groupBy(*by).agg(
        F.try_divide(F.sum(_correct_count()), total).alias("accuracy"),
        total.alias("row_count"),
    )


def detection_rates(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `sensitivity`, `specificity` and `accuracy` from a `confusion_matrix` with 0/1 labels."""
    actual = F.col("actual")
    rates = [
        F.try_divide(
            F.sum(F.when(mask, _correct_count())),
            F.sum(F.when(mask, F.col("row_count"))),
        ).alias(name)
        for name, mask in {
            "sensitivity": actual == 1,
            "specificity": actual == 0,
            "accuracy": F.lit(True),
        }.items()
    ]
    return confusion.groupBy(*by).agg(*rates)


def class_report(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, precision, recall and F1 per `label` from a `confusion_matrix`. A zero denominator gives 0."""
    exploded = confusion.withColumn(
        "label",
        F.explode(F.array_compact(F.array_distinct(F.array("actual", "predicted")))),
    )
    true_positives = F.sum(_correct_count())
    support, predicted_count = (
        F.sum(F.when(F.col(name) == F.col("label"), F.col("row_count")).otherwise(0))
        for name in ("actual", "predicted")
    )
    return exploded.groupBy(*by, "label").agg(
        support.alias("support"),
        safe_divide(true_positives, predicted_count, 0).alias("precision"),
        safe_divide(true_positives, support, 0).alias("recall"),
        safe_divide(2 * true_positives, support + predicted_count, 0).alias("f1"),
    )


def class_averages(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the 'macro' (unweighted) and 'weighted' (by support) averages of a `class_report`. Counts are summed."""
    count_cols = [
        name for name in report.columns if name not in (*by, "label", *_CLASS_SCORES)
    ]
    weights = F.create_map(
        F.lit("macro"), F.lit(1), F.lit("weighted"), F.col("support")
    )
    weighted = report.drop("label").select(
        "*", F.explode(weights).alias("label", "weight")
    )
    means = [
        safe_divide(F.sum(F.col(name) * F.col("weight")), F.sum("weight"), 0).alias(
            name
        )
        for name in _CLASS_SCORES
    ]
    return weighted.groupBy(*by, "label").agg(
        *[F.sum(name).alias(name) for name in count_cols], *means
    )


def classification_reports(
    df: DataFrame, actual: ColumnLike, predicted: ColumnLike, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Compute accuracy, the confusion matrix and the class report in a single pass, keyed by report name."""
    counts = confusion_matrix(df, actual, predicted, by)
    cells = collect_bounded(counts, MAX_CONFUSION_CELLS, "pairs of classes")
    confusion = local_table(df.sparkSession, cells, counts.schema).coalesce(1)
    return {
        "accuracy": accuracy(confusion, by),
        "confusion_matrix": confusion,
        "class_report": class_report(confusion, by),
    }


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve with one point per distinct score (`threshold`), without binning.

    `positives` and `negatives` count rows with exactly that score. `true_positives` and `false_positives` count rows
    with at least that score, and their `_overall` variants count all rows. `tpr` and `fpr` are the corresponding rates.
    """
    points = df.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    sum_cols = {"true_positives": "positives", "false_positives": "negatives"}
    curve = with_running_sums(
        points.dropna(subset=["threshold"]),
        sum_cols,
        [F.desc("threshold")],
        by,
        totals=True,
    )
    return curve.withColumns(
        {
            "tpr": F.try_divide("true_positives", "true_positives_overall"),
            "fpr": F.try_divide("false_positives", "false_positives_overall"),
        }
    )


def area_under_curve() -> Column:
    """Aggregate a `roc_curve` to its AUC: the probability that a positive ranks above a negative (ties count half)."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def balanced_threshold() -> Column:
    """Aggregate a `roc_curve` to the highest threshold at which sensitivity and specificity are closest."""
    true_positives, positives, false_positives, negatives = (
        F.col(name).cast("decimal(18, 0)")
        for name in (
            "true_positives",
            "true_positives_overall",
            "false_positives",
            "false_positives_overall",
        )
    )
    imbalance = F.abs(
        true_positives * negatives - (negatives - false_positives) * positives
    )
    return F.min_by("threshold", F.struct(imbalance, -F.col("threshold")))


def binary_metrics(
    scores: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute `row_count` and any of 'accuracy', 'f1', 'log_loss' and 'auc' from a 0/1 `label` and `probability`."""
    if "auc" in metrics:
        points = roc_curve(scores, "label", "probability", by)
    else:
        points = scores.dropna(subset=["probability"]).withColumns(
            {
                "threshold": F.col("probability"),
                "positives": F.col("label"),
                "negatives": 1 - F.col("label"),
            }
        )
    p = F.col("threshold")
    positives = F.col("positives")
    negatives = F.col("negatives")
    predicted = predicted_class(p)
    total = F.sum(positives + negatives)
    log_likelihood = positives * F.log(F.greatest(p, F.lit(1e-15))) + negatives * F.log(
        F.greatest(1 - p, F.lit(1e-15))
    )
    metric_exprs = {
        "accuracy": F.try_divide(
            F.sum(predicted * positives + (1 - predicted) * negatives), total
        ),
        "f1": F.try_divide(
            2 * F.sum(predicted * positives),
            F.sum(positives + predicted * (positives + negatives)),
        ),
        "log_loss": F.try_divide(-F.sum(log_likelihood), total),
        "auc": area_under_curve(),
    }
    return points.groupBy(*by).agg(
        total.alias("row_count"), *[metric_exprs[name].alias(name) for name in metrics]
    )


def log_loss_of_margin(margin: ColumnLike, label: ColumnLike) -> Column:
    """Compute per-row log loss from the logit of label 1. Numerically stable where the probability rounds to 0 or 1."""
    wrong_class_logit = (1 - 2 * column(label)) * column(margin)
    return F.greatest(wrong_class_logit, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_logit))
    )


def regression_errors(actual: ColumnLike, predicted: ColumnLike) -> list[Column]:
    """Return aggregate expressions for `r2`, `mae` and `rmse`, ignoring rows where `actual` is null."""
    actual = column(actual)
    error = actual - column(predicted)
    r2 = F.when(
        F.min(actual) < F.max(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )
    return [
        r2.alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]
