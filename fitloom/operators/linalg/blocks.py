"""Run NumPy code on blocks of rows inside Spark tasks and reduce the fixed-size results.

All iterative fits follow the same pattern. The model is sent to the tasks, each task computes a partial result whose
size depends on the model rather than the row count (a gradient, a histogram, cluster sums), and the partial results are
merged with a tree reduction.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from fitloom.runtime import MaterializedStep, materialize, with_shuffle_cleanup

K, T = TypeVar("K"), TypeVar("T")

Block = dict[str, np.ndarray]
"""A batch of rows in columnar form. A fixed-length array column is stored as a matrix."""

Fit = Generator[Callable[[Block], Any], Any, T]
"""An iterative fit: a generator that yields per-block functions, receives their summed results and returns a model."""

BLOCK_ROWS = 32_768
BLOCKS_PER_TASK = 8
SMALL_TASKS = 8
FAN_IN = 32

_PARTIAL_SCHEMA = "part int, payload binary"


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy vector, or to a matrix if it holds equal-length lists."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.ListArray | pa.LargeListArray):
        flat = values.flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(values), len(flat) // max(len(values), 1))
    return values.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Convert a vector or matrix to an Arrow array, reversing `to_numpy`. NaN in a vector becomes null."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, pa.array(values.ravel())).cast(
            arrow_type, safe=False
        )
    return pa.array(values, arrow_type, from_pandas=True, safe=False)


def to_block(rows: pa.RecordBatch | pa.Table) -> Block:
    """Convert an Arrow record batch or table to a block."""
    return {name: to_numpy(rows[name]) for name in rows.column_names}


def batch_writer(schema: str) -> Callable[[Mapping[str, Any]], pa.RecordBatch]:
    """Return a function that tasks can use to convert named arrays to an Arrow record batch with the given schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda block: pa.record_batch(
        [to_arrow(block[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def take(block: Block, rows: np.ndarray | slice) -> Block:
    """Select rows from a block by index array, boolean mask or slice."""
    return {name: values[rows] for name, values in block.items()}


def concatenate(blocks: Sequence[Block]) -> Block:
    """Concatenate blocks row-wise."""
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def numpy_udf(
    function: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create a vectorised UDF from a function that takes and returns NumPy vectors or matrices, one batch at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    return F.arrow_udf(
        lambda *columns: to_arrow(function(*map(to_numpy, columns)), arrow_type),
        spark_type,
    )


def cogroup_tiles(
    left: DataFrame,
    right: DataFrame,
    tile_keys: Sequence[str],
    num_partitions: int,
    process_tile: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call `process_tile` with each tile's key and its rows from both sides. The caller must keep tile sizes bounded.

    The partition count is explicit because the work is compute-intensive and Spark sizes partitions only by bytes.
    """
    if left.select(*tile_keys).dtypes != right.select(*tile_keys).dtypes:
        raise TypeError(
            "Tile keys of different types would be hashed to different tasks."
        )
    # Alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.select(*[F.col(name).alias(name) for name in right.columns])
    left, right = (
        side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(process_tile, schema)


def add(left: T, right: T) -> T:
    """Add two numbers or arrays, recursing into tuples, lists and dictionaries."""
    if isinstance(left, dict):
        return {
            **left,
            **{
                key: add(left[key], value) if key in left else value
                for key, value in right.items()
            },
        }
    if isinstance(left, tuple | list):
        return type(left)(map(add, left, right))
    return left + right


def pack(value: Any) -> bytes:
    """Serialize arrays, or built-in containers of arrays, for storage in a binary column."""
    return pickle.dumps(value, pickle.HIGHEST_PROTOCOL)


def unpack(payload: bytes | pa.BinaryScalar) -> Any:
    """Deserialize a payload created by `pack`."""
    return pickle.loads(
        payload.as_buffer() if isinstance(payload, pa.Scalar) else payload
    )


def _unpack_all(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (unpack(payload) for batch in batches for payload in batch["payload"])


def _to_partial_batch(value: Any) -> pa.RecordBatch:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.record_batch(
        {"part": partition_id, "payload": pa.array([pack(value)], pa.binary())}
    )


def _reduce_partition(
    results: Iterator[T], merge: Callable[[T, T], T]
) -> Iterator[pa.RecordBatch]:
    for first in results:
        yield _to_partial_batch(reduce(merge, results, first))


def _tree_reduce(
    partials: DataFrame,
    num_partitions: int,
    merge: Callable[[T, T], T],
    fan_in: int,
    driver_fan_in: int | None = None,
) -> T | None:
    """Tree-reduce one result per partition, in partition order, merging at most `fan_in` results per task.

    The final merge runs on the Spark driver, for which `driver_fan_in` can set a lower limit.
    """
    while num_partitions > (driver_fan_in or fan_in):
        num_partitions = math.ceil(num_partitions / fan_in)
        repartitioned = partials.repartitionById(
            num_partitions, (F.col("part") / fan_in).cast("int")
        ).sortWithinPartitions("part")
        partials = with_shuffle_cleanup(
            repartitioned.mapInArrow(
                lambda batches: _reduce_partition(_unpack_all(batches), merge),
                _PARTIAL_SCHEMA,
            )
        )
    payloads = partials.toArrow()["payload"]
    return reduce(merge, map(unpack, payloads)) if len(payloads) else None


def reduce_rows(
    df: DataFrame,
    step: Callable[[Block], T],
    merge: Callable[[T, T], T] = add,
    fan_in: int = FAN_IN,
) -> T | None:
    """Apply `step` to each batch and merge the results in one pass, without shuffling rows. Return None if empty."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _reduce_partition(
            (step(to_block(batch)) for batch in batches if batch.num_rows), merge
        )

    return _tree_reduce(
        df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA),
        df.rdd.getNumPartitions(),
        merge,
        fan_in,
    )


@dataclass
class Blocks:
    """Rows cached on the executors as blocks for iterative fitting. Use as a context manager.

    Rows are partitioned and sorted by a hash of `id`. Each block is therefore a random sample of the data, results do
    not depend on input partitioning or order, and blocks lost to executor failure are recomputed deterministically.
    """

    frame: DataFrame
    tasks: int
    row_count: int
    rows_per_block: float
    _updated: MaterializedStep | None = field(default=None, init=False)
    _cached_along: list[DataFrame] = field(default_factory=list, init=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        min_rows: int = 2_000,
        block_rows: int = BLOCK_ROWS,
        convert: Callable[[pa.Table], Block] = to_block,
    ) -> Blocks:
        """Build blocks from a DataFrame with a unique `id` column. `min_rows` is the row count that justifies a task.

        The partition count depends on the row count, not the cluster size, so seeded fits are reproducible anywhere.
        """
        row_count = df.count()
        max_useful_tasks = row_count / min_rows
        num_partitions = math.ceil(
            max(
                2,
                min(max_useful_tasks, SMALL_TASKS),
                math.sqrt(max_useful_tasks),
                row_count / block_rows / BLOCKS_PER_TASK,
            )
        )

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty_batches := [batch for batch in batches if batch.num_rows]:
                table = pa.Table.from_batches(non_empty_batches)
                num_blocks = math.ceil(len(table) / block_rows)
                block_size = math.ceil(len(table) / num_blocks)
                yield from (
                    _to_partial_batch(convert(table.slice(start, block_size)))
                    for start in range(0, len(table), block_size)
                )

        partitioned = df.repartition(num_partitions, "id").sortWithinPartitions(
            F.xxhash64("id"), "id"
        )
        return cls(
            partitioned.mapInArrow(split_into_blocks, _PARTIAL_SCHEMA).persist(),
            num_partitions,
            row_count,
            min(row_count / num_partitions, block_rows),
        )

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def _release(self) -> None:
        while self._cached_along:
            self._cached_along.pop().unpersist()
        self.frame.unpersist()
        if self._updated:
            self._updated.discard()

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the blocks."""
        return self.frame.sparkSession

    def cache_along(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until these blocks are released."""
        self._cached_along.append(df.persist())
        # Spark uses a cached DataFrame's partitioning only after the cache has been populated.
        df.count()
        return df

    def reduce(
        self,
        step: Callable[[Block], T],
        merge: Callable[[T, T], T] = add,
        fan_in: int = FAN_IN,
    ) -> T | None:
        """Apply `step` to each block and merge the results in one pass.

        Return None if there are no rows. Use a small `fan_in` for large results.
        """
        return _tree_reduce(self._partials(step, merge), self.tasks, merge, fan_in)

    def wide_sum(self, step: Callable[[Block], T]) -> T | None:
        """Sum large per-block results, such as vocabulary-sized vectors.

        Unlike `reduce`, this collects only the final total to the driver, unless the input is small.
        """
        driver_fan_in = 1 if self.tasks > SMALL_TASKS else None
        return _tree_reduce(
            self._partials(step, add), self.tasks, add, SMALL_TASKS, driver_fan_in
        )

    def _partials(
        self, step: Callable[[Block], T], merge: Callable[[T, T], T]
    ) -> DataFrame:
        return self.frame.mapInArrow(
            lambda batches: _reduce_partition(map(step, _unpack_all(batches)), merge),
            _PARTIAL_SCHEMA,
        )

    def _changed(self, transform: Callable[[Block], Block]) -> DataFrame:
        return self.frame.mapInArrow(
            lambda batches: map(
                _to_partial_batch, map(transform, _unpack_all(batches))
            ),
            _PARTIAL_SCHEMA,
        )

    def mapped(self, transform: Callable[[Block], Block]) -> Blocks:
        """Return new blocks with `transform` applied to each. The result is checkpointed to truncate lineage."""
        return replace(self, frame=materialize(self._changed(transform)).persist())

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace each block with `transform(block)`. The new blocks are released on the next update or context exit."""
        updated = MaterializedStep(self._changed(transform))
        self._release()
        self.frame, self._updated = updated.frame.persist(), updated

    def to_rows(
        self,
        process_block: Callable[[Block], Iterable[Mapping[str, Any]]],
        schema: str,
        per_partition: bool = False,
    ) -> DataFrame:
        """Build a DataFrame from the columns that `process_block` yields for each block.

        If `per_partition` is set, each partition's blocks are concatenated into one first.
        """
        to_batch = batch_writer(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _unpack_all(batches)
            if per_partition and (partition_blocks := list(blocks)):
                blocks = [concatenate(partition_blocks)]
            return (
                to_batch(columns)
                for block in blocks
                for columns in process_block(block)
            )

        return self.frame.mapInArrow(process_partition, schema)


def fit_together(
    blocks: Blocks, fits: Mapping[K, Fit[T]], merge: Callable[[Any, Any], Any] = add
) -> dict[K, T]:
    """Run several fits in lockstep, sharing one pass over the data per iteration.

    Fitting multiple folds or values of k then takes only as many passes as the longest fit.
    """
    combined_fit, results = combine_fits(fits), None
    while True:
        try:
            step = combined_fit.send(results)
        except StopIteration as stop:
            return stop.value
        results = blocks.reduce(step, lambda a, b: list(map(merge, a, b)))


def combine_fits(
    fits: Mapping[K, Generator[Any, Any, T]],
    run_steps: Callable[[list, Block], list] | None = None,
) -> Fit[dict[K, T]]:
    """Combine several fits into one whose step returns a list with one result per unfinished fit.

    To share work between steps, pass `run_steps`, which computes that list from the fits' yielded values and a block.
    """
    models, results_by_key = {}, dict.fromkeys(fits)
    while True:
        steps = {}
        for key, result in results_by_key.items():
            try:
                steps[key] = fits[key].send(result)
            except StopIteration as stop:
                models[key] = stop.value
        if not steps:
            return {key: models[key] for key in fits}
        results = yield partial(run_steps or _run_steps, list(steps.values()))
        results_by_key = dict(zip(steps, results or [None] * len(steps), strict=True))


def with_block_transform(fit: Fit[T], transform: Callable[[Block], Block]) -> Fit[T]:
    """Wrap a fit so that `transform` is applied to each block first, for example to filter rows or derive features."""
    result = None
    while True:
        try:
            step = fit.send(result)
        except StopIteration as stop:
            return stop.value
        result = yield lambda block, step=step: step(transform(block))


def _run_steps(steps: Sequence[Callable[[Block], T]], block: Block) -> list[T]:
    return [step(block) for step in steps]
