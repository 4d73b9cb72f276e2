"""The common input schema for all models, with deterministic train/test splits and cross-validation folds.

An *examples* table has a unique `id`, an array of finite doubles in `features`, a numeric `label` and a `fold`.
Rows in `TEST_FOLD` are scored but never used for training, so new unlabelled rows also belong in that fold.
A model is identified by its *holdout* fold: the model for `TEST_FOLD` is fitted on all training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column
from fitloom.functions.scalars import bucketize
from fitloom.operators.frames.ordering import with_row_index
from fitloom.operators.frames.rows import shuffle_rows
from fitloom.operators.linalg.blocks import Block
from fitloom.runtime import collect_bounded

TEST_FOLD = -1
NUM_FOLDS = 5
MAX_CLASSES = 1_000
ALL_HOLDOUTS = (*range(NUM_FOLDS), TEST_FOLD)
EXAMPLE_COLUMNS = ("id", "features", "label", "fold")


def to_examples(
    df: DataFrame,
    key: ColumnLike,
    features: Sequence[ColumnLike] | Column,
    label: ColumnLike | None = None,
    is_test: Column | None = None,
) -> DataFrame:
    """Add the `id`, `features`, `label` and `fold` columns. All training rows are initially assigned to fold 0."""
    array = (
        features
        if isinstance(features, Column)
        else F.array(*[column(name).cast("double") for name in features])
    )
    return df.withColumns(
        {
            "id": column(key),
            "features": array.cast("array<double>"),
            "label": F.lit(0) if label is None else column(label),
            "fold": (
                F.lit(0) if is_test is None else F.when(is_test, TEST_FOLD).otherwise(0)
            ),
        }
    )


def class_index(value: ColumnLike, classes: Sequence[str]) -> Column:
    """Return the zero-based index of a string label in `classes`, or -1 if it is not found."""
    return (
        F.array_position(F.lit(list(classes)).cast("array<string>"), column(value)) - 1
    ).cast("int")


def feature_count(examples: DataFrame) -> int:
    """Return the length of the `features` arrays, or 0 if there are no rows."""
    first_row = examples.select(F.size("features")).first()
    return first_row[0] if first_row else 0


def last_digit_below(key: ColumnLike, digit: int) -> Column:
    """Return a holdout predicate, `key` mod 10 < `digit`. Splitting by key stays stable as the table grows."""
    return F.pmod(key, F.lit(10)) < digit


def is_training() -> Column:
    """Return a predicate that is true for training rows."""
    return F.col("fold") != TEST_FOLD


def split_name() -> Column:
    """Return a `split` column that labels each row 'train' or 'test'."""
    return F.when(is_training(), "train").otherwise("test").alias("split")


def training_mask(block: Block, holdout: int) -> np.ndarray:
    """Return a boolean mask of the block's training rows, excluding the `holdout` fold."""
    return (block["fold"] != TEST_FOLD) & (block["fold"] != holdout)


def with_folds(
    examples: DataFrame,
    num_folds: int = NUM_FOLDS,
    stratified: bool = True,
    order: Sequence[ColumnLike] = ("id",),
) -> DataFrame:
    """Assign training rows to folds round-robin. If `stratified`, assign per class to preserve class proportions."""
    stratum = F.when(
        is_training(), F.struct("label") if stratified else F.struct(F.lit(0))
    )
    indexed = with_row_index(
        examples.withColumn("_deck", stratum), ["_deck", *order], name="_turn"
    )
    offsets = indexed.groupBy("_deck").agg(F.min("_turn"))
    offset = bucketize(
        "_turn",
        {idx: idx for _, idx in collect_bounded(offsets, MAX_CLASSES, "classes")},
        below=0,
    )
    fold = (
        F.when(is_training(), (F.col("_turn") - offset) % num_folds)
        .otherwise(TEST_FOLD)
        .cast("int")
    )
    return indexed.withColumn("fold", fold).select(*examples.columns)


def with_random_split(
    df: DataFrame, key: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add a seeded `shuffle_index` and assign exactly the first ceil(test_fraction * n) rows to `TEST_FOLD`."""
    fraction = Fraction(test_fraction).limit_denominator(10_000)
    shuffled = shuffle_rows(df, key, seed, name="shuffle_index", size="_rows")
    is_test = (
        F.col("shuffle_index") * fraction.denominator
        < F.col("_rows") * fraction.numerator
    )
    return shuffled.withColumn("fold", F.when(is_test, TEST_FOLD).otherwise(0)).drop(
        "_rows"
    )
