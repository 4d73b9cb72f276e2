"""Bounded samples for fitting dictionaries, pivots and classifiers. Output rows are never sampled."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fitloom.functions.base import ColumnLike
from fitloom.functions.randomness import uniform


def bounded_sample(
    df: DataFrame, max_rows: int, *keys: ColumnLike, seed: int = 0
) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of their keys, so the result is independent of partitioning.

    Each partition is prefiltered, so the task that applies the final limit gets only slightly over `max_rows` rows.
    """
    random_value = uniform(seed, *keys)
    fraction = (1.2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)
