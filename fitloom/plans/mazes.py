"""Reinforcement learning on `maze_moves`: Q-values for each move and routes under the greedy policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.scalars import is_finite
from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.planning.action_values import (
    with_q_values,
    routes,
    with_best_moves,
)
from fitloom.plans.catalog import job
from fitloom.runtime import materialize
from fitloom.sources.tables import read_table

DISCOUNT = 0.8
GOAL_REWARD = 100


@job
def maze_action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Q-value of every move in every maze, and each room's best route to a goal.

    A negative reward marks an invalid move, and moves are deduplicated by keeping the highest reward. A goal is a room
    entered by a move with a reward of at least 100. `route` is set only on a room's best move, if it leads to a goal.
    """
    keys = ["maze_id", "from_room", "to_room"]
    raw_moves = read_table(spark, data_dir, "maze_moves").dropna(subset=keys)
    valid_moves = raw_moves.filter(is_finite("reward") & (F.col("reward") >= 0))
    moves = valid_moves.groupBy(*keys).agg(F.max("reward").alias("reward"))
    scored = materialize(with_best_moves(with_q_values(moves, DISCOUNT)))
    goals = materialize(
        scored.filter(F.col("reward") >= GOAL_REWARD)
        .select("maze_id", "to_room")
        .distinct()
    )
    best_moves = scored.filter("is_best")
    best_routes = best_moves.join(
        routes(best_moves, goals), ["maze_id", "from_room"], "left"
    )
    return union_by_name(best_routes, scored.filter(~F.col("is_best"))).select(
        *keys, "q_value", "q_percent", "is_best", "route"
    )
