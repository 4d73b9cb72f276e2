"""Model-based collaborative filtering using truncated singular value decomposition (SVD)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions import arrays
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.linalg.svd import projection, singular_vector_table
from fitloom.operators.recommend.matrix import RatingMatrix, with_overall_rmse
from fitloom.runtime import materialize


@dataclass(frozen=True, eq=False)
class LowRankModel:
    """A latent factor model that predicts a rating as the sum of user factor * singular value * item factor.

    `users` has (user_id, factors, rated_count, squared_error, rmse), and `items` has (item_id, factors).
    """

    singular_values: np.ndarray
    users: DataFrame
    items: DataFrame


def fit_low_rank_model(matrix: RatingMatrix, rank: int) -> LowRankModel:
    """Fit the best approximation of at most the given `rank`, measured over all entries, including unrated ones.

    Per-user projections and errors use partial aggregation across tasks, so ratings can be arbitrarily skewed by user.
    """
    entries = materialize(matrix.entries)
    singular_values, item_factors = singular_vector_table(
        entries, matrix.item_count, rank
    )
    ratings = lookup_join(entries, item_factors, ["column"], "inner")
    user_vector = projection(len(singular_values)).alias("taste")
    user_vectors = materialize(
        ratings.groupBy("id").agg(user_vector, F.count("*").alias("rated_count"))
    )
    by_user = lookup_join(
        ratings, user_vectors, ["id"], "inner", frequency="rated_count"
    ).groupBy("id")
    errors = by_user.agg(
        F.sum((arrays.dot("taste", "factors") - F.col("value")) ** 2).alias(
            "squared_error"
        )
    )

    is_nonzero = singular_values > 1e-6 * singular_values.max(initial=0)
    inverse = np.divide(
        1, singular_values, out=np.zeros(len(is_nonzero)), where=is_nonzero
    )
    users = user_vectors.join(errors, "id").select(
        F.col("id").alias("user_id"),
        F.zip_with("taste", F.lit(inverse), lambda x, scale: x * scale).alias(
            "factors"
        ),
        "rated_count",
        "squared_error",
    )
    return LowRankModel(
        singular_values,
        with_overall_rmse(users),
        matrix.items.join(item_factors, "column").drop("column"),
    )
