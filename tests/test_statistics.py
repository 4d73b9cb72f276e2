"""Test summary statistics, chart data, feature scaling and matrix operations on edge-case inputs."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.operators.features.scaling import FeatureStatistics
from fitloom.operators.linalg.blocks import Blocks, reduce_rows
from fitloom.operators.linalg.sparse import to_sparse_blocks, to_sparse_rows
from fitloom.operators.linalg.svd import truncated_svd
from fitloom.operators.stats import charts, summary
from fitloom.runtime import local_table
from tests.support import frame


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [
        (1.0, 0.1, None),
        (2.0, 0.1, math.nan),
        (4.0, 0.1, math.inf),
        (-math.inf, 0.1, None),
        (100.0, None, None),
    ]
    return local_table(spark, rows, "varied double, constant double, empty double")


def test_describe(awkward):
    assert sorted(summary.describe(awkward, awkward.columns).collect()) == [
        pytest.approx(("constant", 4, 1, 1, 0.4, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1)),
        ("empty", 0, 5, 0, 0, *[None] * 7),
        pytest.approx(
            (
                "varied",
                4,
                1,
                4,
                107,
                26.75,
                np.std([1, 2, 4, 100], ddof=1),
                1,
                1.75,
                3,
                28,
                100,
            )
        ),
    ]
    assert summary.approximate_profile(awkward, ["empty"]).collect() == [
        ("empty", 0, *[None] * 5, 0)
    ]


def test_correlation_is_undefined_for_zero_variance(awkward):
    actual = {
        row[:2]: row[2:]
        for row in summary.correlation_matrix(awkward, awkward.columns).collect()
    }
    assert (len(actual), actual["varied", "constant"], actual["empty", "varied"]) == (
        9,
        (3, 0, None),
        (0, None, None),
    )


def test_constant_column_has_histogram_without_normal_density_and_scales_to_zero(
    awkward,
):
    actual = frame(charts.histograms(awkward, ["constant", "empty"]), "bin")
    assert_allclose(actual.bin_start, np.linspace(-0.4, 0.5, 10), atol=1e-12)
    assert (
        actual.value_count.tolist() == [0] * 5 + [4] + [0] * 4
        and actual.normal_density.isna().all()
    )
    statistics = FeatureStatistics.of(awkward, F.array("constant", "empty"), 2)
    for scaler in (statistics.standard(), statistics.min_max()):
        assert awkward.select(scaler.columns(["constant", "empty"])).first() == (
            0,
            None,
        )


def test_tree_reduce_merges_results_across_partitions(spark):
    ids_df = spark.range(0, 1_000, 1, 40)
    assert reduce_rows(
        ids_df, lambda block: block["id"].tolist(), lambda left, right: left + right
    ) == list(range(1_000))
    assert reduce_rows(ids_df.filter("id < 0"), lambda block: 1) is None
    with Blocks.of(ids_df, block_rows=10) as blocks, Blocks.of(
        ids_df.repartition(3), block_rows=10
    ) as repartitioned:
        ids = [
            dataset.reduce(lambda block: block["id"], np.append, fan_in=2).tolist()
            for dataset in (blocks, repartitioned)
        ]
        assert blocks.reduce(lambda block: len(block["id"]), max) <= 10
    assert ids[0] == ids[1] != sorted(ids[0]) == list(range(1_000))


def test_blocks_are_unchanged_after_unpersist(spark):
    with Blocks.of(spark.range(500), block_rows=40) as blocks:
        for transform in (None, lambda block: {"id": block["id"].cumsum()}):
            if transform:
                blocks.update(transform)
            cached = blocks.reduce(lambda block: block["id"], np.append)
            blocks.frame.unpersist(blocking=True)
            assert (
                blocks.reduce(lambda block: block["id"], np.append).tolist()
                == cached.tolist()
            )


def make_matrix_entries(spark, matrix):
    entries = [(int(i), int(j), float(matrix[i, j])) for i, j in np.argwhere(matrix)]
    return local_table(
        spark, entries, "row_index bigint, column_index int, value double"
    )


def to_dense(entries_df, shape):
    matrix = np.zeros(shape)
    for i, j, value in entries_df.collect():
        matrix[i, j] += value
    return matrix


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(1)
    return rng.integers(1, 6, (30, 12)) * (
        rng.random((30, 12)) < np.linspace(0.2, 1, 30)[:, None]
    )


@pytest.mark.parametrize("rows", [2, 30])
def test_truncated_svd_matches_numpy_including_low_rank_input(spark, matrix, rows):
    submatrix = matrix[-rows:]
    with to_sparse_blocks(
        to_sparse_rows(
            make_matrix_entries(spark, submatrix), "row_index", "column_index", "value"
        )
    ) as blocks:
        actual = truncated_svd(blocks, 12, rank=3)
    u, singular_values, vt = np.linalg.svd(submatrix, full_matrices=False)
    assert_allclose(
        submatrix @ actual.axes @ actual.axes.T,
        u[:, :3] * singular_values[:3] @ vt[:3],
        atol=1e-8,
    )
