"""Set operations on DataFrame rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPERATIONS = ("union", "intersection", "difference", "symmetric_difference")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def membership_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its `left_copies` and `right_copies` counts. Set operations filter this result."""
    combined = union_by_name(
        left.withColumn("_is_left", F.lit(True)),
        right.withColumn("_is_left", F.lit(False)),
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if("_is_left").alias("left_copies"),
        F.count_if(~F.col("_is_left")).alias("right_copies"),
    )


def membership_condition(operation: str) -> Column:
    """Return the filter on `membership_counts` rows that implements one of `OPERATIONS`."""
    in_left = F.col("left_copies") > 0
    in_right = F.col("right_copies") > 0
    conditions = (
        in_left | in_right,
        in_left & in_right,
        in_left & ~in_right,
        in_left != in_right,
    )
    return conditions[OPERATIONS.index(operation)]


def matching_operations(operations: Sequence[str] = OPERATIONS) -> Column:
    """Return an array column naming the operations whose result includes each `membership_counts` row."""
    return F.array_compact(
        F.array(
            *[
                F.when(membership_condition(operation), operation)
                for operation in operations
            ]
        )
    )


def set_operation(left: DataFrame, right: DataFrame, operation: str) -> DataFrame:
    """Return the distinct rows in the union, intersection, difference or symmetric difference, using one shuffle."""
    return (
        membership_counts(left, right)
        .filter(membership_condition(operation))
        .select(*left.columns)
    )


def set_relations(counts: DataFrame) -> DataFrame:
    """Given `membership_counts`, check if the left side is disjoint from, a subset of or a superset of the right."""
    return counts.agg(
        (F.count_if(membership_condition("intersection")) == 0).alias("is_disjoint"),
        (F.count_if(F.col("right_copies") == 0) == 0).alias("is_subset"),
        (F.count_if(F.col("left_copies") == 0) == 0).alias("is_superset"),
    )
