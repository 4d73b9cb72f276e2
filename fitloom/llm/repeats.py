"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a fixed-length substring of a document. Identical windows are adjacent in a suffix array. Building one
array for the whole corpus would shuffle every byte many times, so the corpus is sharded such that identical windows are
always colocated, and each shard gets its own array:

1. Documents are distributed over *home* partitions. A window's *anchor* is its minimizer: the smallest hash of its
   half-length substrings. It depends only on the window's bytes, and many consecutive windows share it.
2. Each home partition emits its distinct anchors. An anchor that occurs once cannot be part of a duplicate. Every other
   anchor gets a *route*, a shuffle key derived from its first occurrence, so that all anchors of a copied passage get
   the same route.
3. Each *segment* of consecutive windows is shuffled by its route. To limit skew, more frequent anchors are grouped in
   smaller buckets, and the windows of a hot anchor are routed individually, so that a route's size does not grow with
   the number of copies of a passage.
4. The suffixes of each shard are sorted to find the first document that contains each window.
5. The positions of duplicate windows are sent back to their home partitions, where the bytes are removed.

Hashes are only used for partitioning. Duplicates are always detected by comparing the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.randomness import random_index
from fitloom.llm import runs
from fitloom.llm.suffix_array import SuffixSorter
from fitloom.llm.texts import (
    ROW_BYTES,
    iter_chunks,
    flat_bytes,
    hash_strings,
    sliding_values,
    to_binaries,
)
from fitloom.operators.linalg.blocks import to_numpy

PARTITION_BYTES = 8 << 20
SHARD_BYTES = 256 << 10
ROUTE_LOAD = 1 << 12
"""Maximum number of anchor occurrences per route."""

_ANCHORS_SCHEMA = (
    "part int, keys array<int>, numbers array<int>, counts array<int>, home int"
)
_ROUTES_SCHEMA = "home int, numbers array<int>, routes array<bigint>"
_SEGMENTS_SCHEMA = (
    "route bigint, text binary, doc_id bigint, home int, starts array<int>, windows int"
)
_REPEATS_SCHEMA = "home int, starts array<int>, skipped int, windows int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_HASHES_PER_BATCH = 1 << 15


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    home_bytes: int = PARTITION_BYTES,
    route_load: int = ROUTE_LOAD,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller id.

    For each (doc_id, text) row, return doc_id, n_bytes, the removed `spans` (maximal [`start`, `end`) ranges of UTF-8
    byte offsets) and the `kept` bytes, which may contain partial characters. Substrings are matched against the
    original input and never cross document boundaries. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other columns are ignored.
    Texts are never truncated, and empty input produces empty output.
    """
    if length < 2:
        raise ValueError("A repeat has at least two bytes.")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs_df = documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    total_bytes = docs_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = max(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / home_bytes),
    )
    home_id = random_index(
        num_partitions, 0, "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    ).cast("int")
    # All three steps that read the document text reuse this shuffle.
    docs_by_home = (
        docs_df.withColumn("home", home_id)
        .repartitionById(num_partitions, "home")
        .groupBy("home")
    )

    def cogroup_with_docs(
        other_df: DataFrame,
        func: Callable[[_DocumentPartition, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = docs_by_home.cogroup(
            other_df.repartitionById(num_partitions, "home").groupBy("home")
        )
        return cogrouped.applyInArrow(
            lambda docs, other: func(_DocumentPartition(docs, length), other), schema
        )

    anchors = docs_by_home.applyInArrow(
        lambda docs: _count_anchors(_DocumentPartition(docs, length), num_partitions),
        _ANCHORS_SCHEMA,
    )
    grouped_anchors = anchors.repartitionById(num_partitions, "part").groupBy("part")
    segments = cogroup_with_docs(
        grouped_anchors.applyInArrow(
            lambda group: _assign_routes(group, route_load), _ROUTES_SCHEMA
        ),
        _extract_segments,
        _SEGMENTS_SCHEMA,
    )
    shards = segments.repartition(num_partitions, "route").sortWithinPartitions("route")
    return cogroup_with_docs(
        shards.mapInArrow(partial(_find_repeats, length), _REPEATS_SCHEMA),
        _remove_repeated_spans,
        _RESULT_SCHEMA,
    )


class _DocumentPartition:
    """The documents of one home partition, concatenated in a deterministic order with null ids last."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["home"][0].as_py()
        self.length = length
        self.data, self.offsets = flat_bytes(self.rows["text"])
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchored_runs(self) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
        """Return the start, window count and anchor of each run of windows. Anchors are indexed by first occurrence."""
        doc_lengths = np.diff(self.offsets)[: len(self.doc_ids)]
        windows_per_doc = np.maximum(doc_lengths - self.length + 1, 0)
        is_window = np.repeat(
            np.tile([True, False], len(doc_lengths)),
            np.column_stack([windows_per_doc, doc_lengths - windows_per_doc]).ravel(),
        )
        batch_runs = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for offset in range(0, len(is_window) - self.length + 1, _HASHES_PER_BATCH):
            end = min(offset + _HASHES_PER_BATCH + self.length - 1, len(is_window))
            anchors = _compute_anchors(self.data[offset:end], self.length)
            starts, windows = runs.find_runs(
                runs.mark_run_starts(anchors, is_window[offset : offset + len(anchors)])
            )
            is_valid = is_window[offset + starts]
            batch_runs.append(
                (
                    offset + starts[is_valid],
                    windows[is_valid],
                    anchors[starts[is_valid]],
                )
            )
        starts, windows, anchors = map(np.concatenate, zip(*batch_runs, strict=True))
        return starts, windows, pa.array(runs.splitmix64(anchors)).dictionary_encode()


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of every window in `data`."""

    def rolling_reduce(
        values: np.ndarray,
        width: int,
        target_width: int,
        combine: Callable[..., np.ndarray],
    ) -> np.ndarray:
        while (step := min(width, target_width - width)) > 0:
            values = combine(values[:-step], values[step:])
            width = width + step
        return values

    ngram_length = length // 2
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    width = min(8, 1 << ngram_length.bit_length() - 1)
    hashes = (
        sliding_values(data, f"<u{width}")[: len(data) - width + 1].astype(np.uint64)
        * multiplier
    )
    hashes = rolling_reduce(
        hashes ^ hashes >> np.uint64(32),
        width,
        ngram_length,
        lambda left, right: left * multiplier + right,
    )
    return rolling_reduce(hashes, 1, length - ngram_length + 1, np.minimum)


def _group_by_destination(
    partition_col: str, partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per destination partition, collecting each column's values into a list."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts, sizes = runs.find_runs(runs.mark_run_starts(partition_ids[order]))
    list_columns = {
        column: runs.to_lists(values[order], sizes)
        for column, values in columns.items()
    }
    return pa.table(
        {partition_col: partition_ids[order[starts]].astype(np.int32), **list_columns}
    )


def _count_anchors(home: _DocumentPartition, num_partitions: int) -> pa.Table:
    """Count the occurrences of each distinct anchor. A long run, as produced by periodic text, counts several times."""
    _, windows, anchors = home.anchored_runs()
    hashes = anchors.dictionary.to_numpy()
    anchor_counts = _group_by_destination(
        "part",
        hashes % np.uint64(num_partitions),
        keys=(hashes >> np.uint64(33)).astype(np.int32),
        numbers=np.arange(len(hashes), dtype=np.int32),
        counts=np.bincount(
            anchors.indices.to_numpy(), windows // home.length + 1
        ).astype(np.int32),
    )
    return anchor_counts.append_column(
        "home", pa.array(np.full(len(anchor_counts), home.number, np.int32))
    )


def _assign_routes(anchor_counts: pa.Table, max_load: int) -> pa.Table:
    """Assign a route to each anchor that occurs more than once: negative for hot anchors, otherwise positive.

    Consecutive anchors in the first home partition that contains them share a route, in buckets of 256 if they are
    rare, otherwise 16 or 1.
    """
    anchor_counts = anchor_counts.sort_by("home")
    (keys, sizes), (anchor_ids, _), (counts, _) = map(
        runs.from_lists, anchor_counts.select(["keys", "numbers", "counts"])
    )
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    order, (starts, group_sizes) = packed & 0xFFFFFFFF, runs.find_runs(
        runs.mark_run_starts(packed >> 32)
    )
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    starts, group_sizes, totals = (
        values[totals > 1] for values in (starts, group_sizes, totals)
    )

    home_ids = np.repeat(to_numpy(anchor_counts["home"]).astype(np.int64), sizes)
    first_indices = order[starts]
    bucket_sizes = np.select(
        [totals * 256 <= max_load, totals * 16 <= max_load], [256, 16], 1
    )
    bucket_hashes = runs.splitmix64(
        runs.splitmix64(
            home_ids[first_indices] << 32 | anchor_ids[first_indices] // bucket_sizes
        )
        + bucket_sizes.astype(np.uint64)
    )
    routes = ((bucket_hashes >> np.uint64(2)).astype(np.int64) + 1) * np.where(
        totals > max_load, -1, 1
    )
    repeated_indices = order[runs.concat_ranges(starts, group_sizes)]
    return _group_by_destination(
        "home",
        home_ids[repeated_indices],
        numbers=anchor_ids[repeated_indices],
        routes=np.repeat(routes, group_sizes),
    )


def _extract_segments(home: _DocumentPartition, routed: pa.Table) -> pa.Table:
    """Extract a home partition's segments: maximal runs of consecutive windows with the same route."""
    starts, windows, anchors = home.anchored_runs()
    route_by_anchor = np.zeros(len(anchors.dictionary), np.int64)
    route_by_anchor[runs.from_lists(routed["numbers"])[0]] = runs.from_lists(
        routed["routes"]
    )[0]
    routes = route_by_anchor[anchors.indices.to_numpy()]
    group_starts = np.flatnonzero(runs.mark_run_starts(routes, home.rows_at(starts)))
    segments = _Segments(
        home,
        starts[group_starts],
        np.add.reduceat(windows, group_starts),
        routes[group_starts],
    )

    is_hot = (segments.routes < 0) & ~segments.is_copy
    tables = [segments.to_rows(~is_hot)]
    hot_window_starts = runs.concat_ranges(
        segments.starts[is_hot], segments.windows[is_hot]
    )
    for offset in range(0, len(hot_window_starts), SHARD_BYTES):
        chunk = hot_window_starts[offset : offset + SHARD_BYTES]
        tables.append(
            _Segments(home, chunk, np.ones_like(chunk)).to_rows(
                np.ones(len(chunk), bool)
            )
        )
    return pa.concat_tables(tables)


class _Segments:
    """The ordered segments of one home partition, excluding route 0. Routes default to each segment's content hash."""

    def __init__(
        self,
        home: _DocumentPartition,
        starts: np.ndarray,
        windows: np.ndarray,
        routes: np.ndarray | None = None,
    ) -> None:
        has_route = slice(None) if routes is None else routes != 0
        self.home = home
        self.starts = starts[has_route]
        self.windows = windows[has_route]
        byte_slices = map(
            slice,
            self.starts.tolist(),
            (self.starts + self.windows + home.length - 1).tolist(),
        )
        self.texts = pa.array(
            list(map(home.data.tobytes().__getitem__, byte_slices)), pa.binary()
        )
        self.routes = (
            hash_strings(self.texts).view(np.int64)
            if routes is None
            else routes[has_route]
        )
        self.doc_ids = home.doc_ids[home.rows_at(self.starts)]
        self.kinds = self.texts.dictionary_encode().indices.to_numpy()
        self.is_copy = (
            self.doc_ids > _min_per_group(self.doc_ids, self.kinds)[self.kinds]
        )

    def to_rows(self, mask: np.ndarray) -> pa.Table:
        """Emit each distinct segment once, for its first document. Later copies get no text and an arbitrary route."""
        group_ids = 2 * self.kinds + self.is_copy
        order = np.flatnonzero(mask)[np.argsort(group_ids[mask], kind="stable")]
        group_starts, group_sizes = runs.find_runs(
            runs.mark_run_starts(group_ids[order])
        )
        first_indices = order[group_starts]
        position_hashes = runs.splitmix64(
            self.home.number << 32 | self.starts[first_indices]
        ).view(np.int64)
        columns = {
            "route": np.where(
                self.is_copy[first_indices], position_hashes, self.routes[first_indices]
            ),
            "text": self.texts.take(
                pa.array(first_indices, mask=self.is_copy[first_indices])
            ),
            "doc_id": self.doc_ids[first_indices],
            "home": np.full(len(first_indices), self.home.number, np.int32),
            "starts": runs.to_lists(self.starts[order].astype(np.int32), group_sizes),
            "windows": self.windows[first_indices].astype(np.int32),
        }
        return pa.table(columns)


def _min_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _find_repeats(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows in each segment that also occur in an earlier document."""
    for shard in runs.align_batches_to_groups(
        iter_chunks(batches, SHARD_BYTES), "route"
    ):
        known_duplicates = shard.filter(shard["text"].is_null())
        segments = shard.filter(shard["text"].is_valid())
        yield from _build_repeat_rows(
            known_duplicates,
            np.zeros(len(known_duplicates)),
            to_numpy(known_duplicates["windows"]),
        )

        encoded = segments["text"].combine_chunks().dictionary_encode()
        text_ids, (data, offsets) = encoded.indices.to_numpy(), flat_bytes(
            encoded.dictionary
        )
        doc_ids = to_numpy(segments["doc_id"])
        windows = to_numpy(segments["windows"])
        min_doc_ids = min_doc_id_per_window(
            data, offsets, _min_per_group(doc_ids, text_ids), length
        )

        positions = runs.concat_ranges(offsets[text_ids], windows)
        row_indices = runs.lengths_to_run_ids(windows)
        is_repeat = min_doc_ids[positions] < doc_ids[row_indices]
        starts, sizes = runs.find_runs(runs.mark_run_starts(is_repeat, row_indices))
        starts, sizes = starts[is_repeat[starts]], sizes[is_repeat[starts]]
        yield from _build_repeat_rows(
            segments.take(row_indices[starts]),
            positions[starts] - offsets[text_ids[row_indices[starts]]],
            sizes,
        )


def _build_repeat_rows(
    segments: pa.Table, window_offsets: np.ndarray, windows: np.ndarray
) -> list[pa.RecordBatch]:
    range_columns = {
        "skipped": window_offsets.astype(np.int32),
        "windows": windows.astype(np.int32),
    }
    return pa.table(
        {"home": segments["home"], "starts": segments["starts"], **range_columns}
    ).to_batches()


def min_doc_id_per_window(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, at each window's start position, the smallest document id among the texts containing that window."""
    text_lengths = np.diff(offsets)
    windows = sliding_values(data, f"S{length}")
    min_doc_ids = np.repeat(doc_ids, text_lengths)
    for bucket in SuffixSorter(data).buckets(
        runs.concat_ranges(offsets[:-1], text_lengths - length + 1)
    ):
        starts, run_lengths = runs.find_runs(runs.mark_run_starts(windows[bucket]))
        min_doc_ids[bucket] = np.repeat(
            np.minimum.reduceat(min_doc_ids[bucket], starts), run_lengths
        )
    return min_doc_ids


def _remove_repeated_spans(home: _DocumentPartition, repeats: pa.Table) -> pa.Table:
    """Merge overlapping and adjacent duplicate ranges within each document into spans, and remove them."""
    starts, copy_counts = runs.from_lists(repeats["starts"])
    starts = starts.astype(np.int64) + np.repeat(
        to_numpy(repeats["skipped"]), copy_counts
    )
    ends = (
        starts + np.repeat(to_numpy(repeats["windows"]), copy_counts) + home.length - 1
    )
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = runs.mark_run_starts(home.rows_at(starts))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    row_indices = home.rows_at(starts)
    doc_lengths = np.diff(home.offsets)
    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(home.data)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    removed_lengths = np.bincount(row_indices, ends - starts, len(doc_lengths)).astype(
        np.int64
    )
    spans = pa.StructArray.from_arrays(
        [starts - home.offsets[row_indices], ends - home.offsets[row_indices]],
        ["start", "end"],
    )
    columns = {
        "doc_id": home.rows["doc_id"],
        "n_bytes": doc_lengths,
        "spans": runs.to_lists(
            spans, np.bincount(row_indices, minlength=len(doc_lengths))
        ),
        "kept": to_binaries(home.data[keep_mask], doc_lengths - removed_lengths),
    }
    return pa.table(columns)
