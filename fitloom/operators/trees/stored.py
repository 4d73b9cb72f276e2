"""Forests stored as node tables, which can be saved, loaded and used to score new rows without the training data."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_columns
from fitloom.functions.base import ColumnLike, index_range
from fitloom.functions.randomness import random_index
from fitloom.functions.scalars import is_finite
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.linalg.blocks import (
    Block,
    batch_writer,
    cogroup_tiles,
    to_block,
    to_numpy,
)
from fitloom.operators.trees.binning import Bins, binned
from fitloom.operators.trees.crowns import Stand
from fitloom.operators.trees.forest import Forest
from fitloom.operators.trees.growth import (
    NUMBERED_DEPTH,
    VOTE_UNIT,
    Grower,
    Nodes,
    left_paths,
)
from fitloom.operators.trees.planting import LOCAL_ROWS, plant
from fitloom.operators.validation.examples import TEST_FOLD
from fitloom.runtime import MaterializedStep, collect_bounded, materialize, task_count

NODES_PER_SHARD = 1 << 23

_MAX_SHARDS = 100_000
_FEW_NODES, _SLICE_NODES = 1 << 16, 1 << 20
_TILE_ROWS = 1 << 19
_MAX_VISITS_PER_BATCH = 1 << 18
_START_AT_ROOTS = _ARRIVED = -1
_NODE_CHUNK_SCHEMA = "portion bigint, first bigint, last bigint, payload binary"
_TRAVERSAL_SCHEMA = "_row bigint, values array<double>, node_no bigint, votes bigint"


@dataclass(frozen=True)
class _NodeCollector:
    """Collects every tree node and emits no per-row output."""

    bins: Bins
    schema: str = (
        "tree int, depth int, path bigint, left_path bigint, feature int, threshold double, vote bigint"
    )

    def of_rows(
        self,
        stand: Stand,
        nodes: Nodes,
        block: Block,
        rows: np.ndarray,
        leaves: np.ndarray,
    ) -> Iterator[Block]:
        return iter(())

    def of_nodes(self, nodes: Nodes) -> Iterator[Block]:
        threshold = self.bins.values_of(nodes["feature"], nodes["cut"])
        yield nodes | {
            "left_path": left_paths(nodes["path"]),
            "threshold": threshold,
            "vote": nodes["votes"][:, 0],
        }


@dataclass(frozen=True, eq=False)
class StoredForest:
    """A forest stored as (node_no, tree, depth, feature, threshold, left_no, vote), numbered by tree, then by level.

    A row is routed to node `left_no` if its feature is at most the threshold, otherwise to `left_no + 1`. A leaf
    has no threshold, and its `vote` is its class 1 fraction in units of 1 / VOTE_UNIT.
    """

    nodes: DataFrame

    @classmethod
    def fit(
        cls, forest: Forest, examples: DataFrame, local_rows: int = LOCAL_ROWS
    ) -> StoredForest:
        """Fit the forest on the training rows of `examples`."""
        with binned(examples, forest.max_bins) as (blocks, bins):
            grower = Grower(
                forest.rules(bins.width),
                bins.width,
                bins.count,
                2,
                readout_depths=(forest.depth,),
            )
            tree_group = Stand(
                grower,
                TEST_FOLD,
                np.arange(forest.trees),
                np.full(forest.trees, forest.depth),
            )
            nodes = plant(blocks, [tree_group], _NodeCollector(bins), local_rows)
        feature = F.when(F.col("threshold").isNotNull(), F.col("feature")).alias(
            "feature"
        )
        return cls(
            _link_nodes(nodes).select(
                "node_no", "tree", "depth", feature, "threshold", "left_no", "vote"
            )
        )

    def save(self, path: str) -> None:
        """Write the nodes as Parquet, overwriting any existing model at `path`."""
        self.nodes.write.parquet(path, "overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredForest:
        """Load a forest written by `save`."""
        return cls(spark.read.parquet(path))

    def with_probability(
        self,
        df: DataFrame,
        features: ColumnLike,
        nodes_per_shard: int = NODES_PER_SHARD,
    ) -> DataFrame:
        """Add the `probability` of class 1; null if the array `features` has a missing value or the forest is empty.

        Unpruned trees grow with the training data, so the nodes stay in a DataFrame and are cogrouped with the rows in
        shards of bounded size (the `portion` column). Each row is sent to every shard that contains a root, and to
        other shards only when its path through a tree continues there.
        """
        num_trees, max_feature_index = self.nodes.agg(
            F.count_distinct("tree"), F.max("feature")
        ).first()
        if not num_trees:
            return df.withColumn("probability", F.lit(None).cast("double"))
        shard_id = F.expr(f"node_no div {nodes_per_shard}")
        nodes = self.nodes.withColumn("portion", shard_id)
        root_shards = collect_bounded(
            nodes.filter("depth = 0").select("portion").distinct(),
            _MAX_SHARDS,
            "portions",
        )
        node_chunks = MaterializedStep(_serialize_nodes(nodes))

        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        values = F.array(
            *[
                value.cast("double")
                for value in to_columns(features, 1 + (max_feature_index or 0))
            ]
        )
        root_shard_id = F.explode(
            F.lit([row.portion for row in root_shards]).cast("array<bigint>")
        )
        pending = indexed_df.filter(F.forall(features, is_finite)).select(
            "_row", values, F.lit(_START_AT_ROOTS), root_shard_id
        )
        pending = pending.toDF("_row", "values", "node_no", "portion")
        vote_dfs = [
            indexed_df.select("_row", F.lit(None).cast("bigint").alias("votes"))
        ]
        while num_pending := pending.count():
            vote_dfs.append(
                MaterializedStep(
                    _traverse_shards(pending, node_chunks.frame, num_pending)
                ).frame
            )
            pending = (
                vote_dfs[-1]
                .filter(F.col("node_no") != _ARRIVED)
                .drop("votes")
                .withColumn("portion", shard_id)
            )
        node_chunks.discard()
        probabilities = (
            union_by_name(*vote_dfs)
            .groupBy("_row")
            .agg((F.sum("votes") / float(num_trees * VOTE_UNIT)).alias("probability"))
        )
        return indexed_df.drop("probability").join(probabilities, "_row").drop("_row")


def _link_nodes(nodes: DataFrame) -> DataFrame:
    """Number the nodes by (tree, depth, path), adding `node_no` and the left child's number, `left_no`.

    Children are ordered like their parents, so a node's children are preceded only by the roots up to its own tree's
    and two nodes per earlier split. A join is needed only for deep nodes, whose paths are unordered hashes.
    """
    sort_keys = ["tree", "depth", "path"]
    is_split = F.col("threshold").isNotNull()
    num_partitions = task_count(
        nodes.sparkSession, nodes.count(), _FEW_NODES, _SLICE_NODES
    )
    sorted_nodes = (
        nodes.drop("left_path")
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partitioned = MaterializedStep(
        sorted_nodes.withColumn("slice", F.spark_partition_id())
    ).frame
    partition_stats = sorted(
        partitioned.groupBy("slice")
        .agg(F.count("*"), F.count_if(is_split), F.max("depth"))
        .collect()
    )
    cum_counts = np.cumsum(
        [(0, 0), *(row[1:3] for row in partition_stats)], axis=0
    ).tolist()
    partition_offsets = {
        row.slice: start
        for row, start in zip(partition_stats, cum_counts, strict=False)
    }

    def assign_node_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = dict(partition_offsets)
        for batch in batches:
            partition_id = batch["slice"][0].as_py()
            split_mask = to_numpy(batch["threshold"].is_valid())
            nodes_before, splits_before = offsets[partition_id]
            offsets[partition_id] = (
                nodes_before + len(batch),
                splits_before + split_mask.sum(),
            )
            left_numbers = (
                to_numpy(batch["tree"]) + 2 * (splits_before + split_mask.cumsum()) - 1
            )
            new_columns = {
                "node_no": nodes_before + np.arange(len(batch)),
                "left_no": pa.array(left_numbers, mask=~split_mask),
                "left_path": left_paths(to_numpy(batch["path"])),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names} | new_columns
            )

    schema = ", ".join(
        [
            *map(" ".join, partitioned.dtypes),
            "node_no bigint, left_no bigint, left_path bigint",
        ]
    )
    numbered = partitioned.mapInArrow(assign_node_numbers, schema)
    if all(depth <= NUMBERED_DEPTH for *_, depth in partition_stats):
        return numbered
    is_deep = F.col("depth") >= NUMBERED_DEPTH
    deep_nodes = materialize(numbered.filter(is_deep).drop("left_no"))
    children = deep_nodes.select(
        "tree", F.col("path").alias("left_path"), F.col("node_no").alias("left_no")
    )
    return numbered.filter(~is_deep).unionByName(
        deep_nodes.join(children, ["tree", "left_path"], "left")
    )


def _serialize_nodes(nodes: DataFrame) -> DataFrame:
    """Serialize each shard's nodes as Parquet chunks (`_NODE_CHUNK_SCHEMA`), which are much smaller than rows."""
    write = batch_writer(_NODE_CHUNK_SCHEMA)
    delta_encodings = dict.fromkeys(("node_no", "left_no"), "DELTA_BINARY_PACKED")

    def serialize_chunk(batch: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
        chunk = pa.table(batch.filter(pc.equal(batch["portion"], shard_id)))
        sink = pa.BufferOutputStream()
        encodings = {
            "use_dictionary": ["feature", "threshold", "vote"],
            "column_encoding": delta_encodings,
        }
        pq.write_table(
            chunk.drop_columns("portion"), sink, compression="zstd", **encodings
        )
        node_numbers = to_numpy(chunk["node_no"])
        payload = sink.getvalue().to_pybytes()
        return write(
            {
                "portion": [shard_id],
                "first": [node_numbers.min()],
                "last": [node_numbers.max()],
                "payload": [payload],
            }
        )

    derived = (F.col("depth") == 0).alias("is_root"), F.when(
        F.col("left_no").isNull(), F.col("vote")
    ).alias("vote")
    return nodes.select(
        "portion", "node_no", "feature", "threshold", "left_no", *derived
    ).mapInArrow(
        lambda batches: (
            serialize_chunk(batch, shard_id)
            for batch in batches
            for shard_id in batch["portion"].unique().to_pylist()
        ),
        _NODE_CHUNK_SCHEMA,
    )


def _deserialize_nodes(chunks: pa.Table) -> tuple[int, Block]:
    """Return a shard's first node number and its nodes in order, with nulls replaced by -1."""
    first_node = pc.min(chunks["first"]).as_py()
    last_node = pc.max(chunks["last"]).as_py()
    dtypes = {
        "is_root": bool,
        "feature": np.int32,
        "threshold": np.float64,
        "left_no": np.int64,
        "vote": np.int32,
    }
    nodes = {
        name: np.zeros(last_node + 1 - first_node, dtype)
        for name, dtype in dtypes.items()
    }
    for payload in chunks["payload"]:
        chunk = pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
        offsets = to_numpy(chunk["node_no"]) - first_node
        for name, values in nodes.items():
            values[offsets] = to_numpy(
                chunk[name].fill_null(-1) if chunk[name].null_count else chunk[name]
            )
    return first_node, nodes


def _traverse_shards(
    pending: DataFrame, nodes: DataFrame, num_pending: int
) -> DataFrame:
    """Advance each pending row through its shard, returning `_TRAVERSAL_SCHEMA` rows.

    Shards that receive many rows are replicated across several tasks to reduce skew.
    """
    num_tasks = task_count(nodes.sparkSession, num_pending, _TILE_ROWS / 64, _TILE_ROWS)
    write = batch_writer(_TRAVERSAL_SCHEMA)

    def traverse_tile(rows: pa.Table, chunks: pa.Table) -> pa.Table:
        block = to_block(rows)
        block |= _traverse_shard(
            *_deserialize_nodes(chunks), block["values"], block["node_no"]
        )
        # Finished rows no longer need their feature values, and zeros compress well.
        return pa.table(
            write(
                block
                | {
                    "values": np.where(
                        block["node_no"][:, None] == _ARRIVED, 0.0, block["values"]
                    )
                }
            )
        )

    num_replicas = F.ceil(F.count("*") / math.ceil(num_pending / num_tasks)).cast("int")
    replica_counts = materialize(
        pending.groupBy("portion").agg(num_replicas.alias("parts"))
    )
    pending, nodes = (
        lookup_join(df, replica_counts, ["portion"], "inner") for df in (pending, nodes)
    )
    pending = pending.withColumn(
        "part", random_index(F.col("parts"), 0, "_row").cast("int")
    )
    nodes = nodes.withColumn("part", F.explode(index_range(F.col("parts"))))
    return cogroup_tiles(
        pending,
        nodes,
        ["portion", "part"],
        2 * num_tasks,
        traverse_tile,
        _TRAVERSAL_SCHEMA,
    )


def _traverse_shard(
    first_node: int, nodes: Block, features: np.ndarray, start_nodes: np.ndarray
) -> Block:
    """Traverse a shard from each row's start node or from all its roots. Only its last tree can extend beyond it."""
    votes = np.zeros(len(features), np.int64)
    next_nodes = np.full(len(features), _ARRIVED)
    roots = first_node + np.flatnonzero(nodes["is_root"])
    num_nodes = len(nodes["is_root"])
    for batch in np.array_split(
        np.arange(len(features)),
        1 + len(features) * len(roots) // _MAX_VISITS_PER_BATCH,
    ):
        new_rows = batch[start_nodes[batch] == _START_AT_ROOTS]
        resumed_rows = batch[start_nodes[batch] != _START_AT_ROOTS]
        rows = np.concatenate([np.tile(new_rows, len(roots)), resumed_rows])
        offsets = (
            np.concatenate([roots.repeat(len(new_rows)), start_nodes[resumed_rows]])
            - first_node
        )
        while len(rows):
            next_nodes[rows[offsets >= num_nodes]] = (
                first_node + offsets[offsets >= num_nodes]
            )
            rows = rows[offsets < num_nodes]
            offsets = offsets[offsets < num_nodes]
            is_leaf = nodes["left_no"][offsets] < 0
            np.add.at(votes, rows[is_leaf], nodes["vote"][offsets[is_leaf]])
            rows, offsets = rows[~is_leaf], offsets[~is_leaf]
            offsets = (
                nodes["left_no"][offsets]
                - first_node
                + (
                    features[rows, nodes["feature"][offsets]]
                    > nodes["threshold"][offsets]
                )
            )
    return {"votes": votes, "node_no": next_nodes}
