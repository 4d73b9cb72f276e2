"""Run streaming queries over all available data. Rerunning a job with the same folder resumes from its checkpoint."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fitloom.functions.base import ColumnLike, column
from fitloom.sources import filesystem

_PROGRESS_SCHEMA = "batch_no bigint, watermark string, input_rows bigint, late_rows bigint, state_rows bigint"
_REPORT_SECONDS = 5
_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"


def ntz_to_instant(timestamp: ColumnLike) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. A cast would use the session time zone, which may have daylight saving gaps."""
    return F.timestamp_seconds(
        (column(timestamp) - F.expr(_EPOCH)).cast("decimal(20, 6)")
    )


def instant_to_ntz(instant: ColumnLike) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC. Inverse of `ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def _process_available(
    stream: DataFrame, writer: DataStreamWriter, folder: str
) -> None:
    """Process all available data, checkpointing offsets and state to `folder`/checkpoint."""
    checkpoint_dir = f"{folder}/checkpoint"
    spark = stream.sparkSession
    if filesystem.exists(spark, f"{folder}/table") and not filesystem.exists(
        spark, checkpoint_dir
    ):
        # Batch IDs would restart at 0, and the table would skip the new batches as replays.
        raise RuntimeError(
            f"{folder} has a table but no checkpoint. Restore that, or start over in a new folder."
        )
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    filesystem.make_folder(spark, f"{folder}/progress")
    # Spark only retains progress for recent batches, so poll it while the query runs.
    terminated, last_reported_id = False, -1
    while not terminated:
        terminated = query.awaitTermination(_REPORT_SECONDS)
        for progress in query.recentProgress:
            if (
                progress.batchId > last_reported_id
                and "addBatch" in progress.durationMs
            ):
                filesystem.write_text(
                    spark,
                    f"{folder}/progress/{progress.batchId}.json",
                    json.dumps(_batch_metrics(progress)),
                )
                last_reported_id = progress.batchId


def _batch_metrics(progress: StreamingQueryProgress) -> dict[str, int | str | None]:
    return {
        "batch_no": progress.batchId,
        "watermark": progress.eventTime.get("watermark"),
        "input_rows": progress.numInputRows,
        "late_rows": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
    }


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Read the per-batch metrics recorded so far: input rows, dropped late rows and state store rows."""
    return spark.read.schema(_PROGRESS_SCHEMA).json(f"{folder}/progress")


def store_batches(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Call `write_batch` with each micro-batch and its ID. After a crash, the last batch is replayed with the same ID."""
    _process_available(stream, stream.writeStream.foreachBatch(write_batch), folder)


def append_to_files(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream to `folder`/table with exactly-once semantics and return the full table."""
    _process_available(
        stream,
        stream.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/table")


def deduplicate_stream(
    stream: DataFrame, key: list[str], event_time_col: str, lateness: str | None
) -> DataFrame:
    """Deduplicate a stream by `key`.

    By default, keys stay in state indefinitely, so arbitrarily late rows are accepted. A `lateness` such as '7 days'
    sets a watermark that bounds the state, at the cost of dropping rows that arrive later than that.
    """
    if lateness is None:
        return stream.dropDuplicates(key)
    events = stream.withColumn("_event_time", ntz_to_instant(event_time_col))
    events = events.withWatermark("_event_time", lateness)
    return events.dropDuplicatesWithinWatermark(key).drop("_event_time")
