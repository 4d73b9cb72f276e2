"""Exact global ranks for a table of any size, using parallel sorting by regular sampling (Shi and Schaeffer 1992).

Each partition is sorted locally into a *run*. The runs are sampled at regular intervals, and *splitters* (range bounds)
are taken at regular intervals from the sorted sample. The splitters divide each run into segments, and task i merges
the i-th segment of every run. A row's rank is its position in the merged partition plus the number of rows in all
preceding partitions.

Unlike random sampling, regular sampling guarantees that no partition is much more than twice the average size. Ties are
broken by a row's position in its run, so this also holds for heavily skewed keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column
from fitloom.llm.runs import lengths_to_offsets
from fitloom.operators.linalg.blocks import numpy_udf
from fitloom.runtime import materialize, task_count

RUN_ROWS = 4_000_000


def with_ranks(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    name: str = "rank",
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Add a 1-based global row number in ascending order of `keys`, which must be non-null integers.

    Rows with equal keys get consecutive ranks in arbitrary order. An existing column called `name` is replaced.
    """
    key_cols = [
        column(key).cast("bigint").alias(f"key_{index}")
        for index, key in enumerate(keys)
    ]
    ranked_df = _add_rank(df.select(F.struct("*").alias("row"), *key_cols), run_rows)
    return ranked_df.select(
        F.col("row").withField(name, F.col("rank")).alias("row")
    ).select("row.*")


def _row_index_in_partition(id_col: str) -> Column:
    """Extract a row's index within its partition from the lower 33 bits of a `monotonically_increasing_id`."""
    return F.col(id_col).bitwiseAND((1 << 33) - 1)


def _add_rank(df: DataFrame, run_rows: int) -> DataFrame:
    """Add a global `rank` column, ordering by all columns except the first."""
    merged_df = merge_segments(df, run_rows)
    segment_sizes = np.zeros(max(merged_df.rdd.getNumPartitions(), 1), np.int64)
    for segment, size in merged_df.groupBy("segment").count().collect():
        segment_sizes[segment] = size
    segment_offset = F.lit(lengths_to_offsets(segment_sizes))[F.col("segment")]
    return merged_df.select(
        *df.columns,
        (segment_offset + _row_index_in_partition("serial") + 1).alias("rank"),
    )


def merge_segments(df: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """Sort by all columns except the first, adding `segment` (the partition id) and `serial` (increasing within it)."""
    row_count = df.count()
    # At most sqrt(row_count) / 2 partitions limits the sample to a quarter of the rows, so the recursion terminates.
    num_partitions = max(
        min(
            task_count(df.sparkSession, row_count, run_rows / 400, run_rows),
            math.isqrt(row_count) // 2,
        ),
        1,
    )
    tiebreaker_col = f"origin_{len(df.columns)}"
    sort_keys = [*df.columns[1:], tiebreaker_col]
    sorted_runs = materialize(
        df.coalesce(num_partitions)
        .sortWithinPartitions(sort_keys[:-1])
        .withColumn(tiebreaker_col, F.monotonically_increasing_id())
    )
    if num_partitions == 1:
        return sorted_runs.select(
            *df.columns,
            F.lit(0).alias("segment"),
            F.col(tiebreaker_col).alias("serial"),
        )

    splitters = _compute_range_bounds(
        sorted_runs.select(sort_keys),
        row_count // num_partitions**2,
        num_partitions,
        run_rows,
    )
    segment = numpy_udf(
        lambda *columns: splitters.searchsorted(
            _to_sortable_bytes(np.column_stack(columns))
        ),
        "int",
    )(*sort_keys)
    # Spark's multi-key sort is a natural merge sort, so it takes advantage of presorted segments and can spill to disk.
    merged_df = (
        sorted_runs.withColumn("segment", segment)
        .repartitionById(num_partitions, "segment")
        .sortWithinPartitions(sort_keys)
    )
    return materialize(
        merged_df.select(
            *df.columns, "segment", F.monotonically_increasing_id().alias("serial")
        )
    )


def _compute_range_bounds(
    sorted_runs: DataFrame, stride: int, num_partitions: int, run_rows: int
) -> np.ndarray:
    """Return the upper bound of all but the last segment, recursively ranking a sample of ~num_partitions^2 rows."""
    sample = sorted_runs.filter(
        (_row_index_in_partition(sorted_runs.columns[-1]) + 1) % stride == 0
    ).select(F.lit(0).alias("row"), "*")
    step = math.ceil(sample.count() / num_partitions)
    splitter_rows = (
        _add_rank(sample, run_rows)
        .filter(F.col("rank") % step == 0)
        .select(sorted_runs.columns)
        .collect()
    )
    return np.sort(_to_sortable_bytes(np.array(splitter_rows, np.int64)))[
        : num_partitions - 1
    ]


def _to_sortable_bytes(keys: np.ndarray) -> np.ndarray:
    """Encode each row of a signed integer matrix as an order-preserving byte string."""
    unsigned = (keys ^ np.iinfo(np.int64).min).astype(">i8", order="C")
    return unsigned.view(f"S{8 * keys.shape[1]}").ravel()
