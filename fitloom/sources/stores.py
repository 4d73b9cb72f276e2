"""Batch appends and upserts on plain Parquet directories. Concurrent writers are not supported.

Each load writes its own numbered directory and is committed once Spark writes the `_SUCCESS` marker. A failed load
has no effect, and readers of the previous snapshot are unaffected. An already committed load number is skipped, which
makes writes idempotent when a stream replays its last batch.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.runtime import local_table, materialize
from fitloom.sources import filesystem

_COMPACTED_SUFFIX = "-compacted"


@dataclass(frozen=True, eq=False)
class _Store:
    spark: SparkSession
    folder: str
    schema: str | StructType

    def _loads(self) -> list[str]:
        return [
            posixpath.dirname(marker)
            for marker in filesystem.glob_paths(
                self.spark, self.folder, "load=*/_SUCCESS"
            )
        ]

    def _new_load(self, load_no: int | None) -> str | None:
        """Return the path for a new load, or None if `load_no` or a later load is already committed."""
        loads = self._loads()
        next_load_no = (
            int(loads[-1].rpartition("load=")[2].partition("-")[0]) + 1 if loads else 0
        )
        load_no = next_load_no if load_no is None else load_no
        return (
            f"{self.folder}/load={load_no:012d}-{uuid.uuid4().hex}"
            if load_no >= next_load_no
            else None
        )

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


@dataclass(frozen=True, eq=False)
class AppendOnlyTable(_Store):
    """A table that supports only appends."""

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self._loads())

    def append(self, batch: DataFrame, load_no: int | None = None) -> None:
        """Append a batch. Skipped batches go to the noop sink, as a stream only commits state for consumed batches."""
        target_path = self._new_load(load_no)
        batch.write.save(target_path, "parquet" if target_path else "noop", "append")


@dataclass(frozen=True, eq=False)
class ChangeLogTable(_Store):
    """A merge-on-read table with one current row per key, suited to loads whose keys span the whole table.

    Each load writes only its own rows. Reads merge the last compacted snapshot with later loads using `combine`,
    which reduces any set of rows to the current row per key.
    """

    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        loads = self._loads()[len(self.superseded()) :]
        return self.combine(self._read(loads)) if len(loads) > 1 else self._read(loads)

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch into the table."""
        self.combine(batch).write.parquet(self._new_load(None))

    def compact(self) -> None:
        """Write the current snapshot as a single load, so that readers no longer have to merge earlier loads."""
        self.read().write.parquet(self._new_load(None) + _COMPACTED_SUFFIX)

    def superseded(self) -> list[str]:
        """Return load paths older than the last compaction, for a retention job to delete once no reader needs them."""
        loads = self._loads()
        return loads[
            : max(
                (
                    index
                    for index, load in enumerate(loads)
                    if load.endswith(_COMPACTED_SUFFIX)
                ),
                default=0,
            )
        ]


@dataclass(frozen=True, eq=False)
class KeyedTable(_Store):
    """A copy-on-write table in which `combine` reduces existing and new rows to one current row per key.

    `locality` is an integer expression derived from the key, such as its day. It assigns each row to one of `buckets`
    partitions, and a load rewrites only the affected ones.
    """

    combine: Callable[[DataFrame], DataFrame]
    locality: Column
    buckets: int = 16

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(self._current_buckets().values())

    def upsert(self, batch: DataFrame, load_no: int | None = None) -> None:
        """Merge a batch into the table."""
        changes = materialize(batch)
        target_path = self._new_load(load_no)
        if target_path is None:
            return
        bucket = F.pmod(self.locality, F.lit(self.buckets)).alias("bucket")
        affected_ids = {
            row.bucket for row in changes.select(bucket).distinct().collect()
        }
        existing = self._read(
            [
                path
                for bucket_id, path in self._current_buckets().items()
                if bucket_id in affected_ids
            ]
        )
        merged = self.combine(existing.unionByName(changes)).select(
            *existing.columns, bucket
        )
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            target_path
        )

    def superseded(self) -> list[str]:
        """Return bucket paths replaced by later loads, for a retention job to delete once no reader needs them."""
        current_paths = set(self._current_buckets().values())
        return [path for path in self._bucket_folders() if path not in current_paths]

    def _bucket_folders(self) -> list[str]:
        committed_loads = set(self._loads())
        bucket_paths = filesystem.glob_paths(self.spark, self.folder, "load=*/bucket=*")
        return [
            path for path in bucket_paths if posixpath.dirname(path) in committed_loads
        ]

    def _current_buckets(self) -> dict[int, str]:
        return {int(path.rpartition("=")[2]): path for path in self._bucket_folders()}
