"""Executor-side helpers for bounded text chunks as flat byte, character or word arrays. Nulls are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitloom.llm.runs import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from fitloom.runtime import repartition_small_scan

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4_000_000
ROW_BYTES = 64
"""Per-row overhead added to the text size when chunking, which also bounds the number of rows per chunk."""

Strings = pa.Array | pa.ChunkedArray

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Prepare a text DataFrame for Python tasks: repartition small scans across all cores and cap the Arrow batch size.

    Spark's default 64 MB batch is held off-heap several times over in both the JVM and Python. `build_session` sets a
    lower limit. Spark has no per-query setting, so other sessions get that limit here unless they already set one.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return repartition_small_scan(df)


def chunk_slices(texts: Strings, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a column into slices of about `chunk_bytes` bytes. A single text is never split."""
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES,
        chunk_bytes,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in non-empty chunks with about `chunk_bytes` bytes in the `text` column.

    After the last chunk, release unused memory from Arrow's pool, which the idle worker would otherwise retain.
    """
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], chunk_bytes)
    )
    pa.default_memory_pool().release_unused()


def flat_bytes(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert consecutive slices of `values` with the given lengths to an Arrow binary array."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def sliding_values(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a `dtype` value at every byte offset up to and including `len(data)`, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def split_on_whitespace(texts: Strings) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and the count per text.

    Each text ends with an empty-string sentinel, which cannot collide with a word and is included in the count.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    word_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    word_lists = (
        word_lists.combine_chunks()
        if isinstance(word_lists, pa.ChunkedArray)
        else word_lists
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).to_numpy().astype(
        np.int64
    )


def hash_strings(strings: Strings) -> np.ndarray:
    """Compute a 64-bit hash of each string, processing it in 8-byte blocks."""
    data, offsets = flat_bytes(strings)
    lengths = np.diff(offsets)
    block_counts = lengths // 8 + 1
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    masks = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)
    values = (
        sliding_values(data, "<u8")[
            np.repeat(offsets[:-1], block_counts) + block_offsets
        ]
        & masks[np.minimum(remaining, 8)]
    )
    values += (remaining + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.add.reduceat(splitmix64(values), lengths_to_offsets(block_counts)[:-1])


def lowercase_code_points(
    texts: Strings, predicate: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of valid UTF-8 texts and the offsets that delimit each text.

    Characters that fail `predicate`, a function from `numpy.strings`, become 0. Each text also begins and ends with 0.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    code_points = np.frombuffer(
        flat_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    return (alphabet * predicate(alphabet.view("<U1"))).take(
        code_points
    ), lengths_to_offsets(pc.utf8_length(padded).to_numpy())
