"""Product quantisation (Jegou, Douze and Schmid 2011): compress vectors to one byte per subvector.

Vectors are scaled to integers and split into equal-length subvectors. Each subspace has a codebook, trained with
k-means on all rows. Rows are not shuffled between iterations: they are cached in blocks, along with the distance bounds
that let most of them skip a full centroid search (see `bounded_assignment`). Each iteration sends the codebooks to the
executors and collects one exact sum per centroid, so the result is independent of partitioning, and a block lost to an
executor failure is recomputed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.base import ColumnLike, column
from fitloom.llm.bounded_assignment import (
    reassign,
    scan,
    squared_distances,
    to_integer_array,
)
from fitloom.llm.runs import from_lists
from fitloom.llm.texts import to_binaries
from fitloom.operators.linalg.blocks import Block, add, pack, reduce_rows, unpack
from fitloom.runtime import materialize, repartition_small_scan

LARGEST_COMPONENT = 1e100
"""Components of larger magnitude are treated as non-finite. No finite float32 value exceeds this limit."""

_BLOCK_VALUES = 1 << 20
_ROUNDS_PER_CHECKPOINT = 10


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Vector encoder and decoder. `codebooks` holds integers by (subspace, centroid, dim), in units of 1 / `scale`."""

    scale: int
    codebooks: np.ndarray

    def cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split vectors into subvectors of floor(scale * x), indexed by (subspace, row, dim). Zero-pad short ones."""
        (parts, _, subvector_dim), (values, lengths) = self.codebooks.shape, from_lists(
            vectors
        )
        scaled = np.zeros((len(lengths), parts * subvector_dim))
        scaled[np.arange(parts * subvector_dim) < lengths[:, None]] = np.floor(
            values.astype(float) * self.scale
        )
        return to_integer_array(
            np.ascontiguousarray(
                scaled.reshape(len(scaled), parts, subvector_dim).swapaxes(0, 1)
            )
        )

    def encode(self, vector: ColumnLike) -> Column:
        """Encode a vector. Return null if it is invalid or longer than the training vectors, or if there were none."""
        parts, entries, subvector_dim = self.codebooks.shape
        if not entries:
            return F.lit(None).cast("binary")

        def encode_batch(vectors: pa.Array) -> pa.Array:
            return _extract_codes(list(map(scan, self.cut(vectors), self.codebooks)))

        is_encodable = _is_valid_vector(vector) & (
            F.size(vector) <= parts * subvector_dim
        )
        return F.when(
            is_encodable,
            F.arrow_udf(encode_batch, "binary")(F.when(is_encodable, column(vector))),
        )

    def decode(self, code: ColumnLike) -> Column:
        """Reconstruct the approximate vector from a code. A null code decodes to null."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            vectors = [
                code
                and centroids[
                    np.arange(len(centroids)), np.frombuffer(code, np.uint8)
                ].ravel()
                for code in codes.to_pylist()
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        centroids = self.codebooks.astype(float) / self.scale
        return F.arrow_udf(decode_batch, "array<double>")(code)


class CompressionResult(NamedTuple):
    """The encoded `rows`, their `quantizer`, and the fraction of subvectors fully scanned in each assignment step."""

    rows: DataFrame
    quantizer: ProductQuantizer
    scanned_shares: list[float]


def compress(
    df: DataFrame,
    key: str,
    vector: str,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4_096,
) -> CompressionResult:
    """Train codebooks on all rows, and replace the `vector` column with its binary `code` and squared `error`.

    Centroids are initialised from the rows with the smallest keys (nulls last, ties broken by vector), so the codebooks
    are smaller if there are fewer than `entries` rows. Each iteration updates every centroid to the mean of its
    assigned subvectors, rounded down. Ties go to the lower centroid index, and empty clusters keep their centroid.

    Rows whose vector is null or has a null or non-finite component are dropped. All other vectors, including empty
    ones, are zero-padded to the maximum length, rounded up to a multiple of `parts`. Rows are not deduplicated. Other
    columns are preserved, unless they are named `code` or `error`. An error that overflows a long is null. Empty input
    produces no rows and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("An entry's number has to fit in one byte.")
    passthrough = F.struct(
        F.lit(0).alias("code"),
        *[df[f"`{name}`"] for name in df.drop(vector, "code", "error").columns],
    )
    valid_df = (
        df.filter(_is_valid_vector(vector))
        .select(key, vector, passthrough)
        .toDF("key", "vector", "row")
    )
    row_count, max_dim = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    quantizer = ProductQuantizer(
        scale, np.zeros((parts, 0, math.ceil((max_dim or 0) / parts)), int)
    )
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("key"), "vector")
        .limit(entries)
        .select("vector")
        .toArrow()
    )
    history = [quantizer.cut(seed_rows["vector"])]
    scan_fractions = []

    blocks = repartition_small_scan(valid_df.drop("key")).mapInArrow(
        partial(_to_blocks, quantizer), "payload binary"
    )
    for iteration in range(rounds + 1 if row_count else 0):
        prev_blocks = blocks
        blocks = blocks.mapInArrow(
            partial(_assign_blocks, tuple(history)), "payload binary"
        )
        blocks = (
            blocks if (iteration + 1) % _ROUNDS_PER_CHECKPOINT else materialize(blocks)
        ).persist()
        sums, counts, num_scanned = reduce_rows(blocks, _totals)
        prev_blocks.unpersist()
        scan_fractions.append(num_scanned / (row_count * parts))
        if iteration < rounds:
            history.append(
                to_integer_array(
                    np.where(counts > 0, sums // np.maximum(counts, 1), history[-1])
                )
            )

    schema = StructType(
        [valid_df.schema["row"], *StructType.fromDDL("code binary, error bigint")]
    )
    encoded_df = materialize(blocks.mapInArrow(partial(_to_rows, history[-1]), schema))
    blocks.unpersist()
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in schema["row"].dataType.names[1:]
    ]
    return CompressionResult(
        encoded_df.select(*passthrough_cols, "code", "error"),
        replace(quantizer, codebooks=history[-1]),
        scan_fractions,
    )


def _is_valid_vector(vector: ColumnLike) -> Column:
    return F.forall(
        vector, lambda value: F.abs(value.cast("double")) <= LARGEST_COMPONENT
    )


def _serialize_block(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"payload": [pack(block)]})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (unpack(payload) for batch in batches for payload in batch["payload"])


def _to_blocks(
    quantizer: ProductQuantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, _, subvector_dim = quantizer.codebooks.shape
    rows_per_block = 1 + _BLOCK_VALUES // (1 + parts * subvector_dim)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.take(np.arange(start, min(start + rows_per_block, len(batch))))
            yield _serialize_block(
                {"row": rows["row"], "points": quantizer.cut(rows["vector"])}
            )


def _assign_blocks(
    history: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _serialize_block(block | _assign_block(history, block))
        for block in _deserialize_blocks(batches)
    )


def _assign_block(history: Sequence[np.ndarray], block: Block) -> Block:
    """Compute a block's bounds for the latest codebooks, updating its centroid sums only for reassigned subvectors."""
    sum_dtype = np.result_type(block["points"], np.int64)
    sums = block.get("sums", np.zeros(history[-1].shape, sum_dtype)).copy()
    all_bounds = []
    total_scanned = 0
    for subspace, points in enumerate(block["points"]):
        if "bounds" in block:
            prev_bounds = block["bounds"][subspace]
            bounds, num_scanned = reassign(
                points, prev_bounds, [codebooks[subspace] for codebooks in history]
            )
            reassigned = bounds["entry"] != prev_bounds["entry"]
            np.subtract.at(
                sums[subspace],
                prev_bounds["entry"][reassigned],
                points[reassigned].astype(sum_dtype),
            )
        else:
            bounds = scan(points, history[-1][subspace])
            num_scanned = len(points)
            reassigned = slice(None)
        np.add.at(
            sums[subspace],
            bounds["entry"][reassigned],
            points[reassigned].astype(sum_dtype),
        )
        all_bounds.append(bounds)
        total_scanned += num_scanned
    return {"bounds": np.array(all_bounds), "sums": sums, "scanned": total_scanned}


def _totals(batch: Block) -> tuple[np.ndarray, np.ndarray, int]:
    """Return per-centroid sums and counts, as Python integers to avoid overflow, and the number of full scans."""
    totals = (0, 0, 0)
    for block in map(unpack, batch["payload"]):
        counts = [
            np.bincount(entries, minlength=block["sums"].shape[1])
            for entries in block["bounds"]["entry"]
        ]
        block_totals = (
            block["sums"].astype(object),
            np.array(counts).astype(object)[:, :, None],
            block["scanned"],
        )
        totals = add(totals, block_totals)
    return totals


def _extract_codes(bounds: Sequence[np.ndarray]) -> pa.Array:
    centroid_ids = np.column_stack(
        [subspace_bounds["entry"] for subspace_bounds in bounds]
    )
    return to_binaries(centroid_ids.ravel(), np.full(len(centroid_ids), len(bounds)))


def _to_rows(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _deserialize_blocks(batches):
        assigned_centroids = codebooks[
            np.arange(len(codebooks))[:, None], block["bounds"]["entry"]
        ]
        errors = squared_distances(block["points"], assigned_centroids).sum(
            axis=0, dtype=object
        )
        errors = pa.array(np.where(errors < 1 << 63, errors, None), pa.int64())
        yield pa.record_batch(
            {
                "row": block["row"],
                "code": _extract_codes(block["bounds"]),
                "error": errors,
            }
        )
