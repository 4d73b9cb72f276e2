"""Joins that handle skewed keys."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from fitloom.functions.base import ColumnLike, all_of
from fitloom.operators.frames.ordering import with_row_index
from fitloom.runtime import local_table

BROADCAST_BYTES = 48 << 20
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096

_FILTERING_JOINS = ("left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    frequency: str | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, such as a dictionary or an aggregate.

    If the estimated size of `lookup_df` is small, it is broadcast to avoid shuffling `rows`. Otherwise both sides are
    shuffled with hot keys salted. `lookup_df` is read more than once, so materialize it if it is expensive to compute.
    If its `frequency` column holds each key's row count in `rows`, hot keys are detected without scanning `rows`.
    """
    if can_broadcast(lookup_df, broadcast_bytes):
        return _join(rows, F.broadcast(lookup_df), on, how, null_safe)
    key_counts = lookup_df.select(*on, frequency, F.lit(1)) if frequency else None
    return salted_join(rows, lookup_df, on, how, null_safe, key_counts=key_counts)


def can_broadcast(df: DataFrame, broadcast_bytes: int | None = None) -> bool:
    """Scan a DataFrame to check whether its estimated size is within the broadcast threshold."""
    estimated_bytes = (
        df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()[0] or 0
    )
    return estimated_bytes <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )


def tiered_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], frequency: str
) -> DataFrame:
    """Inner join `rows` with heavily skewed keys, such as words, to a large lookup table with one row per key.

    The keys with the highest positive `frequency` are broadcast, up to the broadcast threshold, and only rows with the
    remaining keys are shuffled. Both sides are read more than once.
    """
    tier = F.floor(4 * F.log2(frequency))
    tier_sizes = sorted(
        lookup_df.groupBy(tier)
        .agg(F.sum(sum(map(_estimate_field_bytes, lookup_df.schema))))
        .collect(),
        reverse=True,
    )
    cumulative_sizes = zip(
        tier_sizes, itertools.accumulate(size for _, size in tier_sizes), strict=True
    )
    is_rare = tier <= next(
        (
            tier_id
            for (tier_id, _), total in cumulative_sizes
            if total > BROADCAST_BYTES
        ),
        -1,
    )
    frequent_lookup = lookup_df.filter(~is_rare)
    unmatched_df = rows.join(
        F.broadcast(frequent_lookup.select(*on)), list(on), "left_anti"
    )
    rare_matches = lookup_join(
        unmatched_df, lookup_df.filter(is_rare), on, "inner", frequency=frequency
    )
    return rows.join(F.broadcast(frequent_lookup), list(on)).unionByName(rare_matches)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size of a field in bytes for each row."""
    if isinstance(field.dataType, StringType | BinaryType):
        variable_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        variable_bytes = 8 * F.array_size(field.name)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        variable_bytes = 2 * F.octet_length(F.to_json(field.name))
    else:
        variable_bytes = F.lit(0)
    return 8 + F.zeroifnull(variable_bytes)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys so that each task outputs at most about `hot_rows` rows per key.

    The larger side of a hot key is split across several salts, and the smaller side is replicated to each. Adaptive
    query execution can do this for inner joins, but not for full outer joins or for both sides of a left or right join.
    Optional precomputed `key_counts` must hold the join key columns followed by the left and right row counts.
    """
    if how in _FILTERING_JOINS:
        right = right.select(*on).distinct()
    hot_keys = _find_hot_keys(
        _count_keys(left, right, on) if key_counts is None else key_counts,
        on,
        null_safe,
        hot_rows,
    )
    if hot_keys is None:
        return _join(left, right.hint("merge"), on, how, null_safe)

    salted_left = _add_salt(left, hot_keys, on, F.col("_split_left"), "_left_copy")
    salted_right = _add_salt(right, hot_keys, on, ~F.col("_split_left"), "_right_copy")
    joined = _join(
        salted_left, salted_right.hint("merge"), [*on, "_salt"], how, null_safe
    )
    if how not in _FILTERING_JOINS:
        # Drop unmatched replicas: a replicated row with no match under one salt has a match under another.
        is_matched = F.col("_left_copy").isNotNull() & F.col("_right_copy").isNotNull()
        joined = joined.filter(is_matched | ~F.coalesce("_left_copy", "_right_copy"))
    return joined.drop("_salt", "_left_copy", "_right_copy")


def _count_keys(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    return tagged_keys.groupBy(*on).agg(
        F.count_if("_is_left"), F.count_if(~F.col("_is_left"))
    )


def _find_hot_keys(
    key_counts: DataFrame, on: Sequence[str], null_safe: bool, hot_rows: int
) -> DataFrame | None:
    """Return the top keys with more than `hot_rows` estimated output rows, or None if there are none.

    Any key beyond the `MAX_HOT_KEYS` limit accounts for less than 0.1% of the join's work.
    """
    left_count = F.col("_in_left")
    right_count = F.col("_in_right")
    can_match = all_of(F.col(name).isNotNull() for name in on if not null_safe)
    key_stats = key_counts.toDF(*on, "_in_left", "_in_right").select(
        *on,
        (
            F.greatest(left_count, F.lit(1.0)) * F.greatest(right_count, F.lit(1.0))
        ).alias("_load"),
        (left_count >= right_count).alias("_split_left"),
        (can_match & (left_count > 0) & (right_count > 0)).alias("_matched"),
    )
    hot_keys = (
        key_stats.filter(F.col("_load") > hot_rows)
        .orderBy(F.desc("_load"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys.withColumn(
        "_salts", F.ceil(F.least(F.col("_load") / hot_rows, F.lit(MAX_SALTS)))
    ).drop("_load")
    rows = hot_keys.collect()
    return local_table(key_counts.sparkSession, rows, hot_keys.schema) if rows else None


def _add_salt(
    side: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    is_split: Column,
    replica_col: str,
) -> DataFrame:
    hashable_cols = [name for name, dtype in side.dtypes if "map<" not in dtype]
    row_salt = F.coalesce(F.pmod(F.xxhash64(*hashable_cols), "_salts"), F.lit(0))
    is_replica = F.coalesce(F.col("_matched") & ~is_split, F.lit(False))
    salts = F.when(is_replica, F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(
        F.array(row_salt)
    )
    joined = _join(side, F.broadcast(hot_keys), on, "left", null_safe=True)
    return joined.select(
        *side.columns, is_replica.alias(replica_col), F.explode(salts).alias("_salt")
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in _FILTERING_JOINS:
        return joined
    return joined.withColumns(
        {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
    ).drop(*right_aliases.values())


def _suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]
) -> list[DataFrame]:
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(on)
    return [
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), suffixes, strict=True)
    ]


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner, left, right or outer join. Join keys appear once, and other overlapping columns get suffixes."""
    return salted_join(
        *_suffix_overlapping_columns(left, right, on, suffixes), on, how, null_safe
    )


def keep_matching(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in `other` (left semi join)."""
    return lookup_join(rows, other.select(*on), on, "left_semi")


def drop_matching(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in `other` (left anti join)."""
    return lookup_join(rows, other.select(*on), on, "left_anti")


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[ColumnLike],
    right_order: Sequence[ColumnLike],
    how: str = "outer",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join two DataFrames by row position, which is returned in `row_index`.

    'outer' concatenates them column-wise, 'left' keeps all left rows, and 'inner' keeps positions present in both.
    """
    left = with_row_index(left, left_order, name="row_index")
    right = with_row_index(right, right_order, name="row_index")
    left, right = _suffix_overlapping_columns(left, right, ["row_index"], suffixes)
    return left.join(right, "row_index", how)
