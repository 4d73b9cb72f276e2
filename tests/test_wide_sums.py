"""Tests for the results collected to the Spark driver when aggregating vocabulary- or catalogue-sized vectors."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from fitloom.operators.linalg.sparse import gram_times, to_sparse_blocks
from fitloom.operators.linalg.svd import truncated_svd
from tests.test_bisecting import sparse_table

MATRIX = np.random.default_rng(0).random((100, 5))


@pytest.fixture(scope="module")
def blocks(spark):
    with to_sparse_blocks(
        sparse_table(spark, MATRIX), min_rows=1
    ) as partitioned_blocks:
        yield partitioned_blocks


@pytest.fixture
def received(blocks, monkeypatch):
    """Capture the Arrow tables of partial results collected to the Spark driver."""
    tables, to_arrow = [], type(blocks.frame).toArrow
    monkeypatch.setattr(
        type(blocks.frame),
        "toArrow",
        lambda df: tables.append(to_arrow(df)) or tables[-1],
    )
    return tables


def test_svd_collects_one_aggregated_row_per_pass(blocks, received):
    assert_allclose(
        truncated_svd(blocks, 5, 2).singular_values, np.linalg.svd(MATRIX)[1][:2]
    )
    assert set(map(len, received)) == {1}
