"""Classifier validation and class balancing jobs on the diabetes `screenings`, of which under 25% are positive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import all_finite, finite_or_null, row_sum, sigmoid
from fitloom.operators.features.scaling import standardize
from fitloom.operators.frames.columns import select_by_position, map_columns
from fitloom.operators.frames.grouping import to_long
from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.linalg.blocks import numpy_udf
from fitloom.operators.linear.logistic import Logistic, fit_strengths, score_strengths
from fitloom.operators.linear.perceptron import fit_perceptron
from fitloom.operators.linear.svm import RbfSvm
from fitloom.operators.neural.architectures import perceptron_layers
from fitloom.operators.neural.network import LOGISTIC, Network, Schedule
from fitloom.operators.trees.single import DecisionTree
from fitloom.operators.validation import examples as ex
from fitloom.operators.validation import metrics
from fitloom.operators.validation.comparison import fit_and_held_out_metrics
from fitloom.operators.validation.resampling import Imbalance
from fitloom.plans.catalog import job
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

FEATURES = (
    "preg_count",
    "glucose_concentration",
    "blood_pressure",
    "skin_thickness",
    "serum_insulin",
    "bmi",
    "pedigree_function",
    "age",
)
SEED = 7


def read_labelled_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the screenings whose outcome is 0 or 1."""
    return read_table(spark, data_dir, "screenings").filter(F.col("outcome").isin(0, 1))


def screening_examples(
    spark: SparkSession,
    data_dir: str,
    test_tenths: int = 0,
    features: Sequence[str] = FEATURES,
    standardized: bool = False,
) -> DataFrame:
    """Build examples from labelled screenings with complete features, holding out `test_tenths` in ten patients."""
    complete_rows = read_labelled_screenings(spark, data_dir).filter(
        all_finite(features)
    )
    is_test = ex.last_digit_below("patient_id", test_tenths)
    examples = ex.to_examples(
        complete_rows, "patient_id", features, "outcome", is_test
    ).select(*ex.EXAMPLE_COLUMNS)
    return (
        standardize(examples, len(features), ex.is_training())
        if standardized
        else examples
    )


def patient_columns(split: bool = False) -> list[Column]:
    """Return the output columns for an example: `patient_id`, optionally `split`, and `outcome`."""
    patient_id = F.col("id").alias("patient_id")
    outcome = F.col("label").alias("outcome")
    return [patient_id, ex.split_name(), outcome] if split else [patient_id, outcome]


@job
def screening_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight feature columns by position, add one to each value and compute row totals."""
    selected = select_by_position(
        read_table(spark, data_dir, "screenings"), slice(0, 1 + len(FEATURES))
    )
    columns = selected.columns[1:]
    mapped = map_columns(
        selected, lambda value: finite_or_null(value.cast("double")) + 1, columns
    )
    return mapped.withColumns(
        {
            "value_count": F.size(F.array_compact(F.array(*columns))),
            "row_total": row_sum(*columns),
        }
    )


@job
def screening_split_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly hold out exactly 30% of the patients and assign the rest to unstratified and stratified folds."""
    patients = read_labelled_screenings(spark, data_dir).select(
        F.col("patient_id").alias("id"), F.col("outcome").alias("label")
    )
    training_fold = F.when(ex.is_training(), F.col("fold"))
    unstratified = ex.with_folds(
        ex.with_random_split(patients, "id", 0.3, SEED),
        stratified=False,
        order=["shuffle_index"],
    )
    fold_assignments = ex.with_folds(
        unstratified.withColumn("plain_fold", training_fold), order=["shuffle_index"]
    )
    result = fold_assignments.select(
        *patient_columns(),
        "shuffle_index",
        ex.split_name(),
        F.col("plain_fold").alias("fold"),
        training_fold.alias("stratified_fold"),
    )
    distributions = {
        f"classes_by_{fold_col}": metrics.class_distribution(
            result, "outcome", ["split", fold_col]
        )
        for fold_col in ("fold", "stratified_fold")
    }
    Outputs(spark, output_dir).reports(
        classes_by_split=metrics.class_distribution(result, "outcome", ["split"]),
        **distributions,
    )
    return result


@job
def screening_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stratified 5-fold cross-validation of a logistic regression model.

    Fold -1 is the model fitted on all training rows and evaluated on the test set.
    """
    examples = ex.with_folds(screening_examples(spark, data_dir, test_tenths=3))
    result = materialize(
        fit_and_held_out_metrics(
            Logistic(standardize=True).fit(examples, ex.ALL_HOLDOUTS), examples
        )
    )
    scores = to_long(
        result.filter(ex.is_training()),
        ["fit_accuracy", "held_accuracy", "held_f1", "held_auc"],
    )
    summary = scores.groupBy("measure").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")
    )
    Outputs(spark, output_dir).reports(fold_summary=summary)
    return result


@job
def screening_optimal_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the logistic regression cutoff that balances sensitivity and specificity, and compare it with 0.5."""
    examples = screening_examples(spark, data_dir, test_tenths=3)
    scores = score_strengths(examples, fit_strengths(examples, [1.0]))
    curve = metrics.roc_curve(scores.filter(ex.is_training()), "label", "probability")
    optimal_cutoff, auc = curve.agg(
        metrics.balanced_threshold(), metrics.area_under_curve()
    ).first()

    cutoffs = F.create_map(
        F.lit("default"), F.lit(0.5), F.lit("optimal"), F.lit(optimal_cutoff)
    )
    by_cutoff = scores.select(
        "label",
        "probability",
        ex.split_name(),
        F.explode(cutoffs).alias("cutoff", "threshold"),
    )
    predicted = (F.col("probability") >= F.col("threshold")).cast("int")
    group_keys = ["cutoff", "split", "threshold"]
    confusion = materialize(
        metrics.confusion_matrix(by_cutoff, "label", predicted, group_keys)
    )

    outputs = Outputs(spark, output_dir)
    outputs.figures("training", auc=auc)
    outputs.reports(
        class_shares=metrics.class_distribution(
            examples.select("label", ex.split_name()), "label", ["split"]
        ),
        confusion_matrix=confusion,
    )
    zero_test_counts = confusion.withColumns(
        {"split": F.lit("test"), "row_count": F.lit(0)}
    )
    return metrics.detection_rates(confusion.union(zero_test_counts), group_keys)


@job
def feature_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC of each feature as a univariate predictor of the outcome."""
    values = to_long(
        read_labelled_screenings(spark, data_dir), FEATURES, ["outcome"]
    ).toDF("outcome", "feature", "value")
    curves = metrics.roc_curve(values, "outcome", "value", ["feature"])
    auc_by_feature = (
        curves.groupBy("feature").agg(metrics.area_under_curve().alias("auc")).dropna()
    )
    points = curves.select(
        "feature", "threshold", "true_positives", "false_positives", "tpr", "fpr"
    )
    return points.join(F.broadcast(auc_by_feature), "feature")


@job
def screening_random_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by undersampling the majority ('under') and by oversampling the minority ('over')."""
    imbalance = Imbalance.of(
        read_labelled_screenings(spark, data_dir)
        .select("patient_id", "outcome")
        .toDF("id", "label")
    )
    undersampled = imbalance.under_sample(SEED).withColumns(
        {"method": F.lit("under"), "copy_no": F.lit(0)}
    )
    oversampled = imbalance.over_sample(SEED).withColumn("method", F.lit("over"))
    patient_id, outcome = patient_columns()
    return union_by_name(undersampled, oversampled).select(
        "method", patient_id, "copy_no", outcome
    )


@job
def screening_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE samples that balance the classes by interpolating between minority-class neighbours."""
    return (
        Imbalance.of(screening_examples(spark, data_dir))
        .synthetic_rows(SEED)
        .withColumnRenamed("label", "outcome")
    )


@job
def resampling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare undersampling, oversampling and SMOTE by decision tree AUC. Test rows are never resampled."""
    examples = screening_examples(spark, data_dir, test_tenths=3)
    imbalance = Imbalance.of(examples.filter(ex.is_training()))

    def fit_and_score(method: str) -> DataFrame:
        balanced = imbalance.balanced(method, SEED).withColumn("fold", F.lit(0))
        dataset = materialize(
            union_by_name(balanced, examples.filter(~ex.is_training()))
        )
        return (
            DecisionTree.fit(dataset).predictions().withColumn("method", F.lit(method))
        )

    scores = union_by_name(
        *run_concurrently(
            spark,
            [partial(fit_and_score, method) for method in ("under", "over", "smote")],
        )
    )
    class_counts = [F.sum(name).alias(name) for name in ("negatives", "positives")]
    by_split = metrics.roc_curve(
        scores, "label", "probability", ["method", "fold"]
    ).groupBy("method", "fold")
    split_metrics = by_split.agg(*class_counts, metrics.area_under_curve().alias("auc"))
    is_training = ex.is_training()
    return split_metrics.groupBy("method").agg(
        F.max(F.when(is_training, F.col("negatives"))).alias("negatives"),
        F.max(F.when(is_training, F.col("positives"))).alias("positives"),
        F.max(F.when(is_training, F.col("auc"))).alias("train_auc"),
        F.max(F.when(~is_training, F.col("auc"))).alias("test_auc"),
    )


@job
def screening_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify screenings with an RBF-kernel SVM, with probabilities calibrated on its margin."""
    examples = screening_examples(spark, data_dir, test_tenths=3, standardized=True)
    model = RbfSvm().fit(examples)[ex.TEST_FOLD]
    return examples.withColumn(
        "margin", numpy_udf(model.margin, "double")("features")
    ).select(
        *patient_columns(split=True),
        "margin",
        sigmoid(model.calibration.of(["margin"])).alias("probability"),
        (F.col("margin") > 0).cast("int").alias("predicted"),
    )


@job
def screening_perceptron(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a single perceptron on all screening examples and return its in-sample predictions."""
    examples = screening_examples(spark, data_dir, standardized=True)
    model = fit_perceptron(examples, len(FEATURES), rate=0.002)
    scored = examples.select(*patient_columns(), model.margin().alias("activation"))
    result = scored.withColumn("predicted", (F.col("activation") > 0).cast("int"))
    accuracy = (
        metrics.accuracy(metrics.confusion_matrix(result, "outcome", "predicted"))
        .first()
        .accuracy
    )
    Outputs(spark, output_dir).figures(
        "perceptron", features=FEATURES, **vars(model), accuracy=accuracy
    )
    return result


@job
def screening_mlp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify screenings with an MLP of three 8-unit hidden layers. Patient IDs divisible by 4 are held out."""
    unscaled = screening_examples(spark, data_dir).withColumn(
        "fold", F.when(F.col("id") % 4 == 0, ex.TEST_FOLD).otherwise(0)
    )
    examples = standardize(unscaled, len(FEATURES), ex.is_training())
    network = Network.of(perceptron_layers([len(FEATURES), 8, 8, 8, 1]), LOGISTIC)
    network = network.fit(examples, Schedule(passes=15))

    scored = examples.select(
        *patient_columns(split=True), network.activations()[0].alias("probability")
    )
    result = materialize(scored.withColumn("predicted", metrics.predicted_class()))
    Outputs(spark, output_dir).reports(
        **metrics.classification_reports(result, "outcome", "predicted", by=["split"])
    )
    return result
