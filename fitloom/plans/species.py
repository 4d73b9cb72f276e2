"""Classification jobs that predict the species of `flowers` from their measurements."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.base import ColumnLike
from fitloom.functions.scalars import choose
from fitloom.operators.features.encoding import levels
from fitloom.operators.features.scaling import FeatureStatistics, standardize
from fitloom.operators.linear.bayes import GaussianNaiveBayes
from fitloom.operators.linear.logistic import (
    fit_sparse_one_vs_rest,
    one_vs_rest_probabilities,
)
from fitloom.operators.linear.svm import PairwiseSvm
from fitloom.operators.neighbours.voting import classify_by_neighbours
from fitloom.operators.stats.charts import Axis, mesh_grid
from fitloom.operators.trees.single import DecisionTree
from fitloom.operators.validation.examples import (
    class_index,
    is_training,
    last_digit_below,
    split_name,
    to_examples,
)
from fitloom.operators.validation.metrics import classification_reports
from fitloom.plans.catalog import job
from fitloom.plans.flowers import MEASURES, PETALS, read_valid_flowers
from fitloom.runtime import materialize
from fitloom.sources.outputs import Outputs


def _species_name(index: ColumnLike, species: Sequence[str]) -> Column:
    return choose(index, species).cast("string").alias("predicted")


@dataclass(frozen=True, eq=False)
class _LabelledFlowers:
    """Flower examples with a known species. Each label is an index into `species`, the training set's classes."""

    examples: DataFrame
    species: list[str]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        features: Sequence[str],
        test_tenths: int = 3,
        standardized: bool = True,
    ) -> _LabelledFlowers:
        flowers = read_valid_flowers(spark, data_dir, features).dropna(
            subset=["species"]
        )
        is_test = last_digit_below("flower_id", test_tenths)
        species = levels(flowers.filter(~is_test), "species")
        examples = to_examples(
            flowers, "flower_id", features, class_index("species", species), is_test
        )
        return cls(
            (
                standardize(examples, len(features), is_training())
                if standardized
                else examples
            ),
            species,
        )

    def conclude(
        self,
        scored: DataFrame,
        predicted: ColumnLike,
        extra_col: ColumnLike,
        outputs: Outputs,
    ) -> DataFrame:
        """Map predicted labels to species names and write classification reports for the training and test splits."""
        predicted_species = _species_name(predicted, self.species)
        result = materialize(
            scored.select(
                "flower_id", split_name(), "species", predicted_species, extra_col
            )
        )
        outputs.reports(
            **classification_reports(result, "species", "predicted", by=["split"])
        )
        return result


@job
def species_l1_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify flowers with one-vs-rest L1 logistic regression and report each model's feature weights."""
    flowers = _LabelledFlowers.read(spark, data_dir, MEASURES)
    outputs = Outputs(spark, output_dir)
    models = fit_sparse_one_vs_rest(
        flowers.examples, len(MEASURES), len(flowers.species), c=10
    )
    weights = {
        name: vars(model) for name, model in zip(flowers.species, models, strict=True)
    }
    outputs.figures(
        "weights",
        measures=MEASURES,
        models=weights,
        nonzero=np.count_nonzero([model.weights for model in models]),
    )

    scored = flowers.examples.withColumn("shares", one_vs_rest_probabilities(models))
    return flowers.conclude(
        scored, argmax("shares"), F.array_max("shares").alias("probability"), outputs
    )


@job
def species_decision_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify flowers with an unpruned decision tree (entropy criterion) and export the tree as a graph."""
    flowers = _LabelledFlowers.read(spark, data_dir, MEASURES, standardized=False)
    outputs = Outputs(spark, output_dir)
    tree = DecisionTree.fit(flowers.examples, len(flowers.species), "entropy")
    outputs.texts(tree_graph=tree.graph_lines(MEASURES, flowers.species))

    scored = flowers.examples.join(
        tree.predictions().select("id", "node_id", "predicted"), "id"
    )
    result = flowers.conclude(
        scored, "predicted", F.col("node_id").alias("leaf_id"), outputs
    )
    return result.select("flower_id", "split", "species", "leaf_id", "predicted")


@job
def species_linear_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify flowers with a one-vs-one linear SVM on the petal features and flag the support vectors."""
    flowers = _LabelledFlowers.read(spark, data_dir, PETALS)
    outputs = Outputs(spark, output_dir)
    svm = PairwiseSvm.fit(flowers.examples, len(PETALS), len(flowers.species))
    boundaries = [
        {"species": [flowers.species[label] for label in pair], **vars(plane)}
        for pair, plane in svm.planes.items()
    ]
    outputs.figures("separating_lines", standardized_measures=PETALS, lines=boundaries)
    return flowers.conclude(
        flowers.examples, svm.predicted(), svm.is_support().alias("is_support"), outputs
    )


@job
def species_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each flower by k-nearest neighbours, using exactly five neighbours from the training set."""
    flowers = _LabelledFlowers.read(spark, data_dir, MEASURES)
    scored = classify_by_neighbours(
        flowers.examples, flowers.examples.filter(is_training())
    )
    return flowers.conclude(scored, "voted", "votes", Outputs(spark, output_dir))


@job
def species_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all flowers, including unlabelled ones, with Gaussian naive Bayes."""
    flowers = to_examples(read_valid_flowers(spark, data_dir), "flower_id", MEASURES)
    model = GaussianNaiveBayes.fit(flowers, "species", len(MEASURES))
    predicted = _species_name(argmax("posteriors"), model.classes)
    scored = flowers.withColumn("posteriors", model.posteriors())
    return scored.select(
        "flower_id",
        "species",
        predicted,
        F.array_max("posteriors").alias("probability"),
    )


@job
def decision_region_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-NN (k=5) decision regions on a fine mesh grid over the standardized petal features."""
    flowers = _LabelledFlowers.read(
        spark, data_dir, PETALS, test_tenths=0, standardized=False
    )
    stats = FeatureStatistics.of(flowers.examples, "features", len(PETALS))
    scaled = stats.after(stats.standard())
    padding = 1.0 if flowers.species else 0.0
    axes = [
        Axis.arange(low - padding, high + padding, 0.02)
        for low, high in zip(scaled.minimum, scaled.maximum, strict=True)
    ]

    grid = mesh_grid(spark, *axes).withColumn("features", F.array("x", "y"))
    scored = classify_by_neighbours(
        grid,
        flowers.examples.withColumn("features", stats.standard().array("features")),
    )
    return scored.select(
        "x_index", "y_index", "x", "y", _species_name("voted", flowers.species)
    )
