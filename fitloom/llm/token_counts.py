"""Count tokens per document in flat token files that have no index.

Each file is a single array of token ids, with a separator id after each document. Files are split into blocks that are
scanned for separators independently. A prefix scan then gives each block the number of preceding separators and the
position of the last one, so a document may span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import index_range
from fitloom.llm.runs import to_lists
from fitloom.operators.frames.ordering import with_last_non_null, with_running_sums
from fitloom.runtime import materialize, task_count
from fitloom.sources import filesystem

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 32


def count_tokens(
    files: DataFrame,
    separator_id: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: (path, document_no, start, n_tokens, terminated).

    `files` has each file's `path` and `length` in bytes, as returned by `filesystem.list_files`; `token_dtype` is the
    NumPy dtype of a token id. Documents are numbered from 0 in each file. `start` is the position of a document's
    first token, and `n_tokens` excludes its separator, so consecutive separators produce an empty document. Tokens
    after a file's last separator form a document with `terminated` set to false.

    Empty files, rows with a null path or length, and trailing partial tokens are skipped. Files are deduplicated by
    path. Other columns are ignored.
    """
    itemsize = np.dtype(token_dtype).itemsize
    file_sizes = (
        files.dropna(subset=["path", "length"])
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    file_sizes = file_sizes.select(
        "path", F.expr(f"length div {itemsize}").alias("file_tokens")
    )
    block_count = F.expr(f"(file_tokens + {block_tokens - 1}) div {block_tokens}").cast(
        "int"
    )
    blocks = file_sizes.withColumn("block", F.explode(index_range(block_count)))

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                count = min(block_tokens, block["file_tokens"] - start)
                file_system, path = filesystem.resolve_executor_path(block["path"])
                with file_system.open_input_file(path) as file:
                    tokens = np.frombuffer(
                        file.read_at(count * itemsize, start * itemsize),
                        token_dtype,
                        count,
                    )
                positions = np.flatnonzero(tokens == separator_id) + start
                yield batch.slice(i, 1).append_column(
                    "separators", to_lists(positions, np.array([len(positions)]))
                )

    num_partitions = task_count(files.sparkSession, blocks.count(), 1, BLOCKS_PER_TASK)
    schema = "path string, file_tokens bigint, block int, separators array<bigint>"
    scanned = materialize(
        blocks.repartition(num_partitions).mapInArrow(find_separators, schema)
    )
    return _extract_documents(
        scanned.join(_prefix_scan_separators(scanned), ["path", "block"], "left"),
        block_tokens,
    )


def _prefix_scan_separators(blocks: DataFrame) -> DataFrame:
    """Compute the count and last position of preceding separators for every block except the first of each file."""
    last_separator = F.try_element_at("separators", F.lit(-1))
    block_stats = blocks.select(
        "path",
        "block",
        F.size("separators").alias("count"),
        last_separator.alias("last"),
    )
    running_counts = with_running_sums(
        block_stats, {"count_before": "count"}, ["block"], ["path"]
    )
    forward_filled = with_last_non_null(
        running_counts, {"last_before": "last"}, ["block"], ["path"]
    )
    return forward_filled.select(
        "path", (F.col("block") + 1).alias("block"), "count_before", "last_before"
    )


def _extract_documents(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Explode each block into the documents that end in it. An unterminated document ends at the end of its file."""
    last_before = F.coalesce("last_before", F.lit(-1))
    is_last_block = (F.col("block").cast("bigint") + 1) * block_tokens >= F.col(
        "file_tokens"
    )
    is_unterminated = (
        F.coalesce(F.try_element_at("separators", F.lit(-1)), last_before)
        < F.col("file_tokens") - 1
    )
    ends = F.when(
        is_last_block & is_unterminated,
        F.array_append("separators", F.col("file_tokens")),
    )
    boundaries = blocks.withColumn("end", F.coalesce(ends, "separators"))
    boundaries = boundaries.withColumn(
        "previous", F.slice(F.array_prepend("end", last_before), 1, F.size("end"))
    )
    spans = boundaries.select(
        "path",
        "file_tokens",
        "count_before",
        F.posexplode(F.arrays_zip("previous", "end")),
    )
    start = F.col("col.previous") + 1
    end = F.col("col.end")
    return spans.select(
        "path",
        (F.zeroifnull("count_before") + F.col("pos")).alias("document_no"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )
