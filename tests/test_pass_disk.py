"""Tests for leftover disk usage after multi-pass model fitting."""

import numpy as np

from fitloom.operators.linalg.blocks import Blocks
from tests.support import make_examples, measure_leftover_bytes

FEATURES = np.random.default_rng(0).random((4_000, 8))


def test_reduce_removes_partial_results_from_disk(spark):
    partial_sums = np.random.default_rng(1).random(50_000)
    with Blocks.of(make_examples(spark, FEATURES), min_rows=1_000) as blocks:
        blocks.frame.count()
        total, leftover_bytes = measure_leftover_bytes(
            spark, lambda: blocks.reduce(lambda _: partial_sums, fan_in=2)
        )
    assert np.array_equal(total, 4 * partial_sums)
    assert leftover_bytes < partial_sums.nbytes


def test_update_retains_only_latest_blocks_on_disk(spark):
    def run_updates():
        for _ in range(5):
            blocks.update(lambda block: block | {"features": 2 * block["features"]})
        return blocks.reduce(lambda block: block["features"].max(), max)

    with Blocks.of(make_examples(spark, FEATURES)) as blocks:
        blocks.frame.count()
        max_value, leftover_bytes = measure_leftover_bytes(spark, run_updates)
    assert max_value == 32 * FEATURES.max()
    assert leftover_bytes < 2 * FEATURES.nbytes
