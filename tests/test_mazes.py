"""Tests for per-move Q-values and routes against a reference implementation of value iteration."""

import math

import pytest
from numpy.testing import assert_allclose

from fitloom.operators.planning.action_values import with_q_values
from fitloom.plans.mazes import maze_action_values
from fitloom.runtime import local_table
from tests.support import frame, read_pandas, write_table

MOVE_SCHEMA = "maze_id bigint, from_room bigint, to_room bigint, reward double"
KEY = ["maze_id", "from_room", "to_room"]


def test_small_maze_matches_hand_computed_values(spark, tmp_path):
    moves = [
        (1, 1, 2, 0.0),
        (1, 1, 3, 0.0),
        (1, 2, 4, 100.0),
        (1, 3, 4, 100.0),
        (1, 3, 4, 5.0),
        (1, 4, 4, 100.0),
    ]
    moves += [
        (1, 1, 4, -1.0),
        (1, None, 4, 100.0),
        (1, 2, 1, math.nan),
        (2, 1, 2, 0.0),
        (2, 2, 1, 0.0),
    ]
    actual = sorted(
        maze_action_values(
            spark, write_table(tmp_path, "maze_moves", MOVE_SCHEMA, moves)
        ).collect()
    )
    assert [row.q_value for row in actual] == pytest.approx(
        [400, 400, 500, 500, 500, 0, 0]
    )
    assert [row.q_percent for row in actual] == pytest.approx(
        [80, 80, 100, 100, 100, 0, 0]
    )
    assert [row.route for row in actual] == [
        [1, 2, 4],
        None,
        [2, 4],
        [3, 4],
        [4],
        None,
        None,
    ]
    assert [row.is_best for row in actual] == [
        True,
        False,
        True,
        True,
        True,
        True,
        True,
    ]


def test_q_values_for_partitioned_maze(spark):
    corridor = [
        (1, room, room + step, 0.0) for room in range(1, 40) for step in (-1, 1)
    ] + [(1, 40, 40, 100.0)]
    actual = frame(
        with_q_values(local_table(spark, corridor, MOVE_SCHEMA), 0.8, part_moves=25),
        *KEY
    )
    assert_allclose(
        actual.q_value,
        [0, *(500 * 0.8 ** (41 - actual.to_room[1:-1])), 500],
        rtol=1e-10,
    )


def test_job_matches_reference_value_iteration(spark, data_dir):
    moves = read_pandas(data_dir, "maze_moves", exact=True).dropna()
    moves = (
        moves[[0 <= reward < math.inf for reward in moves.reward]]
        .groupby(KEY)
        .reward.max()
        .to_dict()
    )
    values, previous_values = {}, None
    while values != previous_values:
        previous_values = dict(values)
        for (maze, room, to_room), reward in moves.items():
            values[maze, room] = max(
                values.get((maze, room), 0),
                reward + 0.8 * values.get((maze, to_room), 0),
            )
    q_values = {
        move: reward + 0.8 * values.get((move[0], move[2]), 0)
        for move, reward in moves.items()
    }
    near_optimal_moves = [
        move for move in moves if q_values[move] >= values[move[:2]] * (1 - 1e-6)
    ]
    policy = {move[:2]: move[2] for move in sorted(near_optimal_moves, reverse=True)}
    goals = {
        (maze, to_room) for (maze, _, to_room), reward in moves.items() if reward >= 100
    }

    def trace_route(maze, room):
        route = [room]
        while (maze, route[-1]) not in goals:
            if policy.get((maze, route[-1]), room) in route:
                return None
            route.append(policy[maze, route[-1]])
        return route

    actual = maze_action_values(spark, data_dir).collect()
    assert {row[:3]: row.q_value for row in actual} == pytest.approx(
        q_values, rel=1e-9, abs=0
    )
    assert {row[:3]: row.route for row in actual if row.is_best} == {
        (*state, to_room): trace_route(*state) for state, to_room in policy.items()
    }
    assert len(actual) == len(moves) and not any(
        row.route for row in actual if not row.is_best
    )
