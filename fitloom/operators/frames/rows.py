"""Row selection by rank or position, random sampling and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike
from fitloom.functions.randomness import random_bits
from fitloom.operators.frames.missing import nan_to_null
from fitloom.operators.frames.ordering import with_row_index
from fitloom.runtime import task_count

COMPARED_ROWS = 500_000
"""Approximate row limit per deduplication task, since each task holds all of its distinct rows in memory."""


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For k up to 1,000, Spark also applies the limit before the shuffle, so a large group shuffles only k rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)


def top_rows(
    df: DataFrame, order: Sequence[ColumnLike], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Each task keeps its local top k, which avoids a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the `recency` columns."""
    return top_per_group(df, key, [F.desc(name) for name in recency], 1, "_rank").drop(
        "_rank"
    )


def head(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows in ascending order, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, order)).limit(num_rows)


def tail(df: DataFrame, order: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the last `num_rows` rows in ascending order, with nulls last."""
    return (
        df.orderBy(*map(F.desc_nulls_first, order))
        .limit(num_rows)
        .orderBy(*map(F.asc_nulls_last, order))
    )


def rows_at(
    df: DataFrame, order: Sequence[ColumnLike], positions: range | Sequence[int]
) -> DataFrame:
    """Select rows by a range or list of zero-based positions, which are returned in `row_index`."""
    index = F.col("row_index")
    if isinstance(positions, range) and positions:
        low, high = sorted((positions[0], positions[-1]))
        is_selected = index.between(low, high) & ((index - low) % positions.step == 0)
    else:
        is_selected = index.isin(list(positions))
    return with_row_index(df, order, name="row_index").filter(is_selected)


def shuffle_rows(
    df: DataFrame, key: str, seed: int, name: str = "position", size: str | None = None
) -> DataFrame:
    """Assign each row a random zero-based position. The order depends only on the seed and the unique `key`."""
    return with_row_index(df, [random_bits(seed, key), key], name=name, size=size)


def sample_rows(df: DataFrame, key: str, num_rows: int, seed: int) -> DataFrame:
    """Sample exactly `num_rows` rows (or all, if there are fewer) without replacement, independent of input order."""
    return df.orderBy(random_bits(seed, key), key).limit(num_rows)


def _repartition_if_large(df: DataFrame, key: str) -> DataFrame:
    """Repartition a large DataFrame by its unique key, as a highly compressed file split can hold millions of rows."""
    if (row_count := df.count()) <= COMPARED_ROWS:
        return df
    return df.repartition(task_count(df.sparkSession, row_count, 1, COMPARED_ROWS), key)


def _deduplicated_keys(
    df: DataFrame,
    subset: Sequence[str] | None,
    key: str,
    keep: Literal["first", "last"],
) -> DataFrame:
    subset = [name for name in df.columns if name != key] if subset is None else subset
    aggregate = {"first": F.min, "last": F.max}[keep]
    return nan_to_null(df).groupBy(*subset).agg(aggregate(key).alias(key)).select(key)


def with_duplicate_flags(
    df: DataFrame,
    key: str,
    flags: dict[str, tuple[Sequence[str] | None, Literal["first", "last"]]],
) -> DataFrame:
    """Add one flag per `name: (subset, keep)`, true for every row that `drop_duplicates` would remove."""
    result = df = _repartition_if_large(df, key)
    for name, (subset, keep) in flags.items():
        retained_keys = _deduplicated_keys(df, subset, key, keep).withColumn(
            name, F.lit(False)
        )
        # Force a sort-merge join: nearly all keys are retained, but Spark underestimates the size of one column
        # from a wide table and would broadcast them.
        result = result.join(retained_keys.hint("merge"), key, "left").fillna(
            {name: True}
        )
    return result


def drop_duplicates(
    df: DataFrame,
    key: str,
    subset: Sequence[str] | None = None,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Deduplicate on `subset` (all non-key columns by default), keeping the first or last row by the unique `key`.

    Null and NaN are treated as equal. Duplicate groups are only aggregated and the join uses the unique key, so heavily
    duplicated rows do not cause skew.
    """
    df = _repartition_if_large(df, key)
    return df.join(
        _deduplicated_keys(df, subset, key, keep).hint("merge"), key, "left_semi"
    ).select(*df.columns)
