"""Multinomial naive Bayes on sublinear TF-IDF weights. The model is a DataFrame, so it scales to any vocabulary."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_columns, argmax, softmax
from fitloom.functions.scalars import choose
from fitloom.operators.features.encoding import MAX_LEVELS
from fitloom.operators.text.weighting import (
    document_frequencies,
    smooth_weight,
    term_rows,
    unscaled_weight,
)
from fitloom.runtime import collect_bounded, materialize


@dataclass(frozen=True, eq=False)
class TextNaiveBayes:
    """A fitted naive Bayes text classifier.

    `terms` holds each term's training document frequency (`documents`) and smoothed weight per class (`masses`).
    """

    class_sizes: dict[str, int]
    class_masses: list[float]
    terms: DataFrame
    term_count: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        key: str,
        label: str,
        max_doc_fraction: float = 0.5,
        smoothing: float = 1,
    ) -> TextNaiveBayes:
        """Fit on documents with a `bag` and a string label, ignoring terms in more than `max_doc_fraction` of them."""
        class_sizes = dict(
            sorted(
                collect_bounded(train_df.groupBy(label).count(), MAX_LEVELS, "classes")
            )
        )
        corpus_size = sum(class_sizes.values())
        vocabulary = document_frequencies(train_df).filter(
            F.col("documents") <= max_doc_fraction * corpus_size
        )
        weight = smooth_weight(key, corpus_size, sublinear=True)
        by_term = (
            term_rows(train_df, key, vocabulary)
            .withColumn("weight", weight)
            .groupBy("term", "documents")
        )

        weights_by_class = [
            F.when(F.col(label) == name, F.col("weight")).otherwise(0.0)
            for name in class_sizes
        ]
        smoothed_weights = F.array(
            *[F.sum(weights) + smoothing for weights in weights_by_class]
        ).cast("array<double>")
        terms = materialize(by_term.agg(smoothed_weights.alias("masses")))
        term_count, *class_totals = terms.agg(
            F.count("*"), *map(F.sum, to_columns("masses", len(class_sizes)))
        ).first()
        return cls(class_sizes, class_totals, terms, term_count)

    def classify(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace `bag` with the `predicted` class and its `probability`, using class priors if no terms are known."""
        corpus_size = sum(self.class_sizes.values())
        priors = [size / corpus_size for size in self.class_sizes.values()]
        weight = unscaled_weight(corpus_size, sublinear=True)
        l2_norm = F.sqrt(F.sum(weight * weight))
        joint_log_likelihoods = [
            math.log(prior) + F.sum(weight * F.log(term_weight / class_total)) / l2_norm
            for prior, term_weight, class_total in zip(
                priors,
                to_columns("masses", len(priors)),
                self.class_masses,
                strict=True,
            )
        ]
        by_document = term_rows(documents, key, self.terms).groupBy(key)
        class_scores = by_document.agg(
            F.array(*joint_log_likelihoods).cast("array<double>").alias("joints")
        )

        posteriors = F.coalesce(softmax("joints"), F.lit(priors).cast("array<double>"))
        scored = documents.join(class_scores, key, "left").withColumn(
            "posteriors", posteriors
        )
        return scored.select(
            *documents.drop("bag").columns,
            choose(argmax("posteriors"), list(self.class_sizes))
            .cast("string")
            .alias("predicted"),
            F.array_max("posteriors").alias("probability"),
        )
