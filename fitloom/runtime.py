"""Runtime helpers for checkpointing, parallelism and size-limited collects to the driver."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PicklableLock:
    """A lock that can be pickled with a task closure. Unpickling creates a new lock."""

    def __init__(self) -> None:
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple:
        return type(self), ()


_SETTINGS_LOCK = _PicklableLock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors of the cluster share."
        )
    temp_dir = tempfile.mkdtemp(prefix="fitloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage. The result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a copy of `df` for a single action, whose shuffle files are deleted as soon as it finishes."""
    conf = df.sparkSession.conf
    # A DataFrame reads this setting at creation time, so the session's value can be restored right afterwards.
    with _SETTINGS_LOCK.lock:
        previous_value = conf.get(_CLEANUP_SETTING)
        conf.set(_CLEANUP_SETTING, True)
        try:
            return df.select("*")
        finally:
            conf.set(_CLEANUP_SETTING, previous_value)


class MaterializedStep:
    """An intermediate result of a long job, checkpointed as `frame`. Its shuffle files are deleted immediately.

    Spark otherwise cleans up shuffles and checkpoints only after a driver garbage collection, which may not happen
    before the disks fill up. `discard` can only delete the checkpoint that this instance created.
    """

    def __init__(self, df: DataFrame) -> None:
        self.frame = materialize(with_shuffle_cleanup(df))
        self._checkpoint = (
            self.frame._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )

    def discard(self) -> None:
        """Delete the checkpoint files. `frame` must not be read afterwards."""
        spark = self.frame.sparkSession
        checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(self._checkpoint)
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has at most one split per core; return larger inputs unchanged.

    With so few splits the data may be skewed: a file with a single row group fills one split and leaves the rest empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() <= cores else df


def task_count(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Return the number of tasks for `total_work`: one per core, adjusted for the minimum and maximum work per task."""
    cores = spark.sparkContext.defaultParallelism
    return int(
        max(
            1,
            min(cores, math.ceil(total_work / min_per_task)),
            math.ceil(total_work / max_per_task),
        )
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as a model's classes, raising ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more.")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(actions), 8))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
