"""Read and write plain text files, either as numbered lines or as a corpus with one document per file."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize
from fitloom.sources import filesystem

LINES_PER_CHUNK = 250_000
FILES_PER_FOLDER = 100_000

_SPLITS_PER_TASK = 32
_CHUNK_PATH_PATTERN = r"^file_name=([^/]*)/first_line=(-?[0-9]+)/"


def write_numbered_lines(
    lines: DataFrame, directory: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write (file_name, line_no, line_text) rows as text files in a new directory.

    Long files are split into chunks, each written by a single task under `file_name=<name>/first_line=<number>/`.
    Gaps in the line numbers are padded with empty lines.
    """
    first_line = F.col("line_no") - F.pmod(F.col("line_no") - 1, F.lit(lines_per_chunk))
    chunks = lines.withColumns(
        {"file_name": F.url_encode("file_name"), "first_line": first_line}
    )
    chunk_window = Window.partitionBy("file_name", "first_line").orderBy("line_no")
    gap = F.col("line_no") - F.coalesce(
        F.lag("line_no").over(chunk_window) + 1, F.col("first_line")
    )
    padded = chunks.withColumn(
        "line_text", F.concat(F.repeat(F.lit("\n"), gap.cast("int")), "line_text")
    )
    ordered = padded.sortWithinPartitions("file_name", "first_line", "line_no")
    ordered.select("file_name", "first_line", "line_text").write.partitionBy(
        "file_name", "first_line"
    ).text(directory)


def read_numbered_lines(
    spark: SparkSession, directory: str, line_end: str | None = None
) -> DataFrame:
    """Recursively read text files as (file_name, line_no, line_text) rows, with file names relative to `directory`.

    Large files are read in parallel splits and numbered from per-split line counts, which avoids shuffling the lines.
    Chunks from `write_numbered_lines` are reassembled. The default line separators are LF, CR and CRLF.
    """
    text = spark.read.text(str(directory), lineSep=line_end, recursiveFileLookup=True)
    split_keys = ["file_path", "file_block_start"]
    scanned = materialize(
        text.select(
            "value", *[f"_metadata.{name}" for name in split_keys], _scan_order()
        )
    )

    splits = scanned.groupBy(*split_keys).agg(
        F.min("scan_order").alias("first_seen"), F.count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("lines")
    path = _relative_path("file_path", filesystem.qualify_path(spark, directory))
    is_chunk = path.rlike(_CHUNK_PATH_PATTERN)
    file_name = F.when(
        is_chunk,
        F.url_decode(_unescape(F.regexp_extract(path, _CHUNK_PATH_PATTERN, 1))),
    ).otherwise(path)
    first_line = F.when(
        is_chunk, F.regexp_extract(path, _CHUNK_PATH_PATTERN, 2).cast("bigint")
    ).otherwise(1)
    offset = first_line + preceding_lines - F.col("first_seen")
    offsets = materialize(
        splits.select(*split_keys, file_name.alias("file_name"), offset.alias("offset"))
    )

    line_no = F.col("scan_order") + F.col("offset")
    with_offsets = lookup_join(scanned, offsets, split_keys)
    return with_offsets.select(
        "file_name", line_no.alias("line_no"), F.col("value").alias("line_text")
    )


def _scan_order() -> Column:
    return F.monotonically_increasing_id().alias("scan_order")


def _unescape(text: ColumnLike) -> Column:
    """Decode percent-encoded characters, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _relative_path(uri: ColumnLike, base_dir: str) -> Column:
    scheme_pattern = r"^[^:/]+:/+"
    prefix = re.sub(scheme_pattern, "", base_dir).rstrip("/") + "/"
    return F.substr(
        F.regexp_replace(_unescape(uri), scheme_pattern, ""), F.lit(len(prefix) + 1)
    )


def read_corpus(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read each file as one (path, file_name, text) row, with the path relative to `directory`."""
    files = spark.read.load(str(directory), "binaryFile", recursiveFileLookup=True)
    path = _relative_path(
        "_metadata.file_path", filesystem.qualify_path(spark, directory)
    )
    # Spark assumes an open cost of megabytes per file, so without coalescing a task gets only a few dozen small files.
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    documents = files.select(
        path.alias("path"), F.make_valid_utf8("content").alias("text")
    ).coalesce(num_tasks)
    return documents.select(
        "path", F.substring_index("path", "/", -1).alias("file_name"), "text"
    )


def write_corpus(
    documents: DataFrame, directory: str, files_per_folder: int = FILES_PER_FOLDER
) -> None:
    """Write each (file_name, text) row as a UTF-8 file, hash-partitioned into numbered subdirectories of `directory`.

    Files are written on the executors. Task retries are idempotent: they write the same bytes to the same paths.
    """
    spark = documents.sparkSession
    root = filesystem.qualify_path(spark, directory)
    filesystem.make_folder(spark, root)
    bucket = F.pmod(
        F.xxhash64("file_name"), F.lit(documents.count() // files_per_folder + 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_dir = filesystem.resolve_executor_path(root)
        for batch in batches:
            for bucket_id in batch["subfolder"].unique().to_pylist():
                file_system.create_dir(f"{base_dir}/{bucket_id}")
            for document in batch.to_pylist():
                if "/" in document["file_name"]:
                    raise ValueError(
                        f"Not a plain file name: {document['file_name']!r}"
                    )
                target_path = (
                    f"{base_dir}/{document['subfolder']}/{document['file_name']}"
                )
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(document["text"].encode())
            yield batch.select(["file_name"])

    bucketed = documents.select(bucket.alias("subfolder"), "file_name", "text")
    bucketed.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()
