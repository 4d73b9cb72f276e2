"""K-nearest-neighbours classification by majority vote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.neighbours.search import Exclude, nearest_neighbours
from fitloom.operators.validation.examples import is_training
from fitloom.operators.validation.learners import SCORE_COLUMNS, Learner


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Return the most frequent neighbour label (`voted`) and its `votes` per `id`. Ties go to the lowest label."""
    vote_counts = neighbours.groupBy("id", "neighbour_label").agg(
        F.count("*").cast("int").alias("votes")
    )
    majority_label = F.max_by(
        "neighbour_label", F.struct("votes", -F.col("neighbour_label"))
    )
    return vote_counts.groupBy("id").agg(
        majority_label.alias("voted"), F.max("votes").alias("votes")
    )


def classify_by_neighbours(
    queries: DataFrame, train_df: DataFrame, k: int = 5, exact: bool = True
) -> DataFrame:
    """Add `voted` and `votes` to the queries. They are null and 0, respectively, if there are no training rows."""
    votes = majority_vote(nearest_neighbours(queries, train_df, k, exact=exact))
    return queries.join(votes, "id", "left").fillna({"votes": 0})


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Estimate the probability of label 1 as its fraction of the `k` nearest neighbours. All folds share one search."""

    k: int = 5
    exact: bool = False

    def held_out_scores(
        self, examples: DataFrame, holdouts: Sequence[int]
    ) -> DataFrame:
        held_out = examples.filter(F.col("fold").isin(*holdouts))
        neighbours = nearest_neighbours(
            held_out,
            examples.filter(is_training()),
            self.k,
            Exclude.SAME_FOLD,
            self.exact,
        )
        probabilities = neighbours.groupBy("id").agg(
            F.avg("neighbour_label").alias("probability")
        )
        return held_out.join(probabilities, "id", "left").select(*SCORE_COLUMNS)
