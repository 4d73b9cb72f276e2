"""Tests for neighbour search and clustering against brute force, with small cells and tiles to cover all code paths."""

import itertools

import numpy as np
import pytest
from numpy.testing import assert_allclose
from fitloom.operators.neighbours.cells import CentroidCells
from fitloom.operators.neighbours.voting import classify_by_neighbours
from tests.support import make_examples, frame, pairwise_squared_distances


@pytest.fixture(scope="module")
def features():
    """Return coarse grid points with many ties, an extreme outlier, and one point duplicated in a third of the rows."""
    points = np.random.default_rng(0).integers(0, 9, (450, 3)) / 10
    points[::3], points[1] = points[0], 1e4
    return points


def brute_force_neighbours(features, exclude_mask, k):
    squared_distances = np.where(
        exclude_mask, np.inf, pairwise_squared_distances(features, features).round(9)
    )
    return np.argsort(squared_distances, axis=1, kind="stable")[:, :k].ravel()


def test_voting_with_too_few_or_no_training_rows(spark):
    df = make_examples(spark, [[0], [1], [5]], labels=[2, 1, 0])
    assert {
        (row.voted, row.votes)
        for row in classify_by_neighbours(df, df.filter("id < 2")).collect()
    } == {(1, 1)}
    assert [
        (row.voted, row.votes)
        for row in classify_by_neighbours(df, df.limit(0)).collect()
    ] == [(None, 0)] * 3


def test_hierarchical_search_finds_nearest_centroid():
    points = np.random.default_rng(0).normal(size=(1 << 15, 4))
    cells = CentroidCells.plan(points, depth=13, refinements=1)
    assert (
        np.mean(
            cells.home(points[:500])
            == pairwise_squared_distances(points[:500], cells.levels[-1]).argmin(axis=1)
        )
        >= 0.99
    )
