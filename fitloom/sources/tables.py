"""Readers for Parquet tables in a data directory. Table `name` is stored as the file or directory `name.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Stream a table's files as they arrive, with `max_bytes_per_trigger` as a soft limit on micro-batch size."""
    # The braces make the path a glob, which the file source accepts for both a single file and a directory.
    path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )
