"""Validate the bisecting k-means tree against its definition using dense vectors."""

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from fitloom.operators.cluster.bisecting import bisect
from fitloom.runtime import local_table
from tests.support import frame


def sparse_table(spark, points):
    rows = [
        (point_id, np.flatnonzero(point).tolist(), point[point != 0])
        for point_id, point in enumerate(points)
    ]
    return local_table(
        spark, rows, "id bigint, columns array<int>, values array<double>"
    )


def check_tree(points, paths, distances, levels, tolerance):
    """Validate each split and the distances to leaf centroids. `points` must be sorted by ID."""
    for level in range(levels):
        num_misassigned = 0
        for prefix, members in paths.groupby(paths.str[:level]).indices.items():
            cluster_points, branches = (
                points[members],
                paths.str[level : level + 1].to_numpy()[members],
            )
            if np.ptp(cluster_points, axis=0).max() < 1e-14:
                assert set(paths[members]) == {prefix}
                continue
            assert branches[0] == "0" and set(branches) == {"0", "1"}
            left, right = (
                cluster_points[branches == branch].mean(axis=0) for branch in "01"
            )
            num_misassigned += (
                (cluster_points @ (right - left) > (right @ right - left @ left) / 2)
                != (branches == "1")
            ).sum()
        assert num_misassigned <= tolerance * len(points)
    for members in paths.groupby(paths).indices.values():
        expected = np.linalg.norm(
            points[members] - points[members].mean(axis=0), axis=1
        )
        assert_allclose(distances[members], expected, atol=1e-7)


def test_single_row_and_empty_table(spark):
    assert bisect(sparse_table(spark, np.ones((1, 2))), 2, 1).rows.select(
        "path", "distance"
    ).first() == ("", 0)
    assert bisect(sparse_table(spark, []), 0, 3).rows.count() == 0
