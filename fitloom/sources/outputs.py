"""Reports and auxiliary tables that a job writes in addition to its main result."""

from __future__ import annotations

import json
import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import run_concurrently, scratch_folder
from fitloom.sources import filesystem

log = logging.getLogger(__name__)


class Outputs:
    """Writer for a job's named outputs under `folder`, which defaults to a new path in the shared directory.

    A rerun into the same directory overwrites outputs with the same names and leaves everything else untouched.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or scratch_folder(spark, "outputs")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def figures(self, name: str, **values: Any) -> None:
        """Log a few summary values, such as model coefficients, and write them to `name.json`."""
        text = json.dumps(values, default=lambda array: array.tolist())
        log.info("%s: %.1000s", name, text)
        filesystem.write_text(self.spark, self.path(f"{name}.json"), text + "\n")

    def reports(self, **summaries: DataFrame) -> None:
        """Write human-readable aggregates, each as a JSON Lines directory."""
        self._write("json", summaries)

    def tables(self, **tables: DataFrame) -> None:
        """Write tables for downstream jobs, each as a Parquet directory."""
        self._write("parquet", tables)

    def texts(self, **lines: DataFrame) -> None:
        """Write single-column DataFrames of lines, each as a directory of text files."""
        self._write("text", lines)

    def _write(self, file_format: str, frames: dict[str, DataFrame]) -> None:
        writes = [
            partial(df.write.save, self.path(name), file_format, "overwrite")
            for name, df in frames.items()
        ]
        run_concurrently(self.spark, writes)
        log.info("Wrote %s to %s", ", ".join(frames), self.folder)
