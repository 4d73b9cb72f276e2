"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Return (node, component) for every non-root node. A component's root and label is its smallest node id.

    `df` is an edge list with two id columns; nulls, self-loops and duplicate edges are ignored. In each iteration, a
    node's parent is its smallest neighbour with a lower id. The edge to the parent is redirected to the grandparent
    (pointer jumping), and every other edge is redirected to the parents of its endpoints. Each iteration halves path
    lengths without increasing the edge count, until every component is a star graph.
    """
    edges_df = materialize(
        df.dropna()
        .select(*_orient_edge(*df.columns))
        .filter(F.col("high") > F.col("low"))
    )
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        joined_df = lookup_join(
            lookup_join(edges_df, parents_df, ["high"]),
            parents_df.toDF("low", "above_low"),
            ["low"],
        )
        is_parent_edge = F.col("low") == F.col("parent")
        if not joined_df.filter(
            ~is_parent_edge | F.col("above_low").isNotNull()
        ).count():
            return parents_df.toDF("node", "component")
        endpoints = _orient_edge(
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("above_low", "low"),
        )
        edges_df = materialize(
            joined_df.select(*endpoints).filter(F.col("high") > F.col("low")).distinct()
        )


def _orient_edge(src: ColumnLike, dst: ColumnLike) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
