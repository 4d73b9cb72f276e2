"""Q-values and optimal routes for tables of moves (maze_id, from_room, to_room, reward), with one row per move.

Value iteration runs within tasks on partitions of bounded size. Most mazes fit in one partition and converge in one
round. Larger mazes are split across partitions, which exchange room values between rounds until convergence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.ordering import with_row_index
from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.linalg.blocks import to_block
from fitloom.runtime import materialize, task_count

MOVES_PER_PARTITION = 250_000
TIE_TOLERANCE = 1e-6

_ROOM = ["maze_id", "from_room"]
_NEXT_ROOM = ["maze_id", "to_room"]
_TOLERANCE = 1e-12


def with_q_values(
    moves: DataFrame, discount: float, part_moves: int = MOVES_PER_PARTITION
) -> DataFrame:
    """Add each move's `q_value`: its non-negative reward plus the discounted maximum Q-value of the next room."""
    indexed = with_row_index(moves, ["from_room", "to_room"], ["maze_id"], size="moves")
    num_partitions = task_count(moves.sparkSession, indexed.count(), 10_000, part_moves)
    partition_id = F.pmod(
        F.xxhash64("maze_id") % num_partitions
        + F.floor(F.col("position") / part_moves),
        F.lit(num_partitions),
    ).cast("int")
    pending = indexed.select(
        *moves.columns,
        "moves",
        partition_id.alias("lot"),
        F.col("reward").alias("q_value"),
    )

    def solve_partition(partition_moves: pa.Table) -> pa.Table:
        return _run_value_iteration(discount, partition_moves)

    converged = []
    while True:
        by_partition = pending.repartitionById(num_partitions, "lot").groupBy("lot")
        solved = materialize(by_partition.applyInArrow(solve_partition, pending.schema))
        converged.append(solved.filter(F.col("moves") <= part_moves))
        split_mazes = solved.filter(F.col("moves") > part_moves)
        if split_mazes.isEmpty():
            break
        room_values = materialize(
            split_mazes.groupBy(*_ROOM)
            .agg(F.max("q_value"))
            .toDF(*_NEXT_ROOM, "next_value")
        )
        joined = lookup_join(split_mazes, room_values, _NEXT_ROOM)
        target_q = F.col("reward") + discount * F.zeroifnull("next_value")
        if not joined.filter(target_q > F.col("q_value") * (1 + _TOLERANCE)).count():
            converged.append(split_mazes)
            break
        pending = joined.withColumn("q_value", F.greatest("q_value", target_q)).select(
            *solved.columns
        )
    return union_by_name(*converged).drop("moves", "lot")


def _run_value_iteration(discount: float, moves: pa.Table) -> pa.Table:
    """Update the Q-values of the given moves until convergence. They never decrease, so the loop terminates."""
    block, num_moves = to_block(moves), len(moves)
    endpoints = np.column_stack(
        [
            np.tile(block["maze_id"], 2),
            np.concatenate([block["from_room"], block["to_room"]]),
        ]
    )
    rooms, room_indices = np.unique(endpoints, axis=0, return_inverse=True)
    room_values = np.zeros(len(rooms))
    q_values = block["q_value"]
    previous = None
    while not np.array_equal(q_values, previous):
        np.maximum.at(room_values, room_indices[:num_moves], q_values)
        previous = q_values
        q_values = np.maximum(
            q_values, block["reward"] + discount * room_values[room_indices[num_moves:]]
        )
    return moves.drop_columns("q_value").append_column("q_value", pa.array(q_values))


def with_best_moves(q_table: DataFrame) -> DataFrame:
    """Add `q_percent` of the maze's maximum Q-value and flag each room's best move. Ties go to the lowest `to_room`."""
    max_q = materialize(q_table.groupBy(*_ROOM).agg(F.max("q_value").alias("top")))
    candidates = lookup_join(q_table, max_q, _ROOM).filter(
        F.col("q_value") >= F.col("top") * (1 - TIE_TOLERANCE)
    )
    policy = materialize(
        candidates.groupBy(*_ROOM).agg(F.min("to_room").alias("chosen"))
    )
    joined = lookup_join(
        lookup_join(q_table, policy, _ROOM),
        max_q.groupBy("maze_id").agg(F.max("top").alias("top")),
        ["maze_id"],
    )
    percent = F.zeroifnull(100 * F.try_divide("q_value", "top"))
    return joined.select(
        *q_table.columns,
        percent.alias("q_percent"),
        F.expr("to_room = chosen").alias("is_best"),
    )


def routes(best_moves: DataFrame, goals: DataFrame) -> DataFrame:
    """Return (maze_id, from_room, route) for the rooms whose best moves lead to one of the `goals` (maze_id, room).

    Uses path doubling: each round extends every unfinished route with the route from its last room. Routes that
    reach a dead end or contain a cycle are dropped.
    """
    flagged = lookup_join(
        best_moves, goals.toDF(*_ROOM).withColumn("at_goal", F.lit(True)), _ROOM
    )
    flagged = lookup_join(
        flagged, goals.toDF(*_NEXT_ROOM).withColumn("to_goal", F.lit(True)), _NEXT_ROOM
    )
    route = F.when(F.col("at_goal"), F.array("from_room")).otherwise(
        F.array("from_room", "to_room")
    )
    is_done = F.coalesce("at_goal", "to_goal", F.lit(False))
    routes_df = materialize(
        flagged.select(*_ROOM, route.alias("route"), is_done.alias("is_done"))
    )
    while not (unfinished := routes_df.filter(~F.col("is_done"))).isEmpty():
        prefixes = unfinished.select(
            *_ROOM,
            F.element_at("route", -1).alias("to_room"),
            F.col("route").alias("start"),
        )
        extended_route = F.concat("start", F.slice("route", 2, F.size("route"))).alias(
            "route"
        )
        joined = lookup_join(
            prefixes,
            routes_df.withColumnRenamed("from_room", "to_room"),
            _NEXT_ROOM,
            "inner",
        )
        is_acyclic = F.size(F.array_distinct("route")) == F.size("route")
        extended_df = joined.select(*_ROOM, extended_route, "is_done").filter(
            is_acyclic
        )
        routes_df = materialize(
            routes_df.filter("is_done").union(extended_df).hint("rebalance")
        )
    return routes_df.drop("is_done")
