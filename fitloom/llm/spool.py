"""Array files on shared storage, for data that tasks read repeatedly and that should not be reshuffled."""

from __future__ import annotations

import uuid
from typing import Any

import zstandard
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.linalg.blocks import pack, unpack
from fitloom.sources import filesystem


class Spool(filesystem.ScratchFolder):
    """A scratch folder that tasks write to and read from. Its contents survive executor loss."""

    def put(self, value: Any) -> str:
        """Write arrays or plain containers of arrays from a task. Return a file name unique across task attempts."""
        file_name = uuid.uuid4().hex
        with filesystem.create_in_task(f"{self.path}/{file_name}") as stream:
            stream.write(zstandard.compress(pack(value), 1))
        return file_name

    def get(self, file_name: str) -> Any:
        """Read a value written by `put`. Call this from within a task."""
        file_system, path = filesystem.resolve_executor_path(f"{self.path}/{file_name}")
        with file_system.open_input_file(path) as file:
            return unpack(zstandard.decompress(file.read()))

    def table(
        self, df: DataFrame, reader_session: SparkSession | None = None
    ) -> DataFrame:
        """Write a DataFrame to the spool as Parquet and read it back to truncate its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return (reader_session or df.sparkSession).read.schema(df.schema).parquet(path)
