"""Near-duplicate document clustering using MinHash LSH with sequential Bayesian verification.

Documents with identical words are deduplicated first. The rest are bucketed by LSH band. Buckets with the same minimum
document id are merged into a *neighbourhood*, so near-duplicates, which share many bands, are shuffled only a few
times. Each task verifies its candidate pairs locally, skips pairs that are already connected and emits only edges.

A neighbourhood too large for one task is first randomly partitioned into tiles twice, which connects most of a cluster
in linear time. A second, block-by-block pass tests every pair that is still in different components. Bucket sizes are
not capped; the cost is superlinear only for documents that share bands but belong to different clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import index_range
from fitloom.functions.randomness import random_index
from fitloom.llm.components import connected_components
from fitloom.llm.minhash import ShingleSets, SimilarityTest
from fitloom.llm.runs import (
    mark_run_starts,
    concat_ranges,
    find_runs,
    to_lists,
    align_batches_to_groups,
)
from fitloom.llm.texts import iter_chunks, flat_bytes, prepare_for_python_tasks
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.linalg.blocks import to_numpy
from fitloom.runtime import materialize, task_count

TILE_ROWS = 256
TILE_BYTES = 2 << 20
PAIRS_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame, test: SimilarityTest | None = None, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every (doc_id, text) row.

    Two documents are connected if they pass `test`, which defaults to a similarity of 0.8 on five-word shingles. The
    minimum id in a component is its component id, and that document is marked as kept. Null, empty and blank texts
    never match. Rows with the same id are treated as one document with the edges of all their texts. Rows with a null
    id are excluded from matching and kept, with a null component id. Texts of any length are compared in full, by words
    rather than hashes. Other columns are ignored, and empty input produces empty output.
    """
    test = test or SimilarityTest()
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, n_shingles bigint, n_bytes bigint, digest binary, keys array<bigint>"
    sketches = materialize(
        prepare_for_python_tasks(texts).mapInArrow(
            partial(_compute_sketches, test), schema
        )
    )

    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    with_original = lookup_join(
        eligible,
        _find_duplicate_keys(eligible, "digest", "original"),
        ["digest"],
        frequency="size",
    )
    members = _build_neighbourhoods(
        with_original.filter(
            F.coalesce(F.col("doc_id") == F.col("original"), F.lit(True))
        )
    )
    oversized = members.groupBy("leader").agg(
        _count_blocks(F.count("*"), F.sum("n_bytes"), tile_rows).alias("blocks")
    )
    oversized = materialize(oversized.filter(F.col("blocks") > 1))

    edges = _find_edges(
        texts, _assign_initial_tiles(lookup_join(members, oversized, ["leader"])), test
    )
    components = connected_components(
        edges.union(with_original.select("doc_id", "original"))
    )
    if oversized.count():
        labelled = _with_component(
            lookup_join(members, oversized, ["leader"], "left_semi"), components
        )
        components = connected_components(
            components.union(
                _find_edges(texts, _assign_remaining_tiles(labelled, tile_rows), test)
            )
        )
    clustered = _with_component(sketches.select("doc_id", "n_shingles"), components)
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _compute_sketches(
    test: SimilarityTest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles = ShingleSets.of(chunk["text"], test.shingle_words)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(shingles.offsets),
            "n_bytes": np.diff(flat_bytes(chunk["text"])[1]),
            "digest": shingles.digests(),
            "keys": to_lists(
                test.band_keys(shingles).ravel(), np.full(len(chunk), test.bands)
            ),
        }
        yield pa.record_batch(columns)


def _find_duplicate_keys(df: DataFrame, key: str, min_id_col: str) -> DataFrame:
    """Return the keys that occur in multiple rows, each with its minimum document id and row count."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias(min_id_col), F.count("*").alias("size")
    )
    return materialize(groups.filter(F.col("size") > 1))


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return (leader, doc_id, bands, n_bytes); `bands` is a bitmask of the bands that map the document to `leader`."""
    banded = sketches.select(
        "doc_id", "n_bytes", F.posexplode("keys").alias("band", "key")
    )
    collisions = lookup_join(
        banded,
        _find_duplicate_keys(banded, "key", "leader"),
        ["key"],
        "inner",
        frequency="size",
    )
    bands = F.bit_or(F.expr("shiftleft(1L, band)"))
    return materialize(
        collisions.groupBy("leader", "doc_id").agg(
            bands.alias("bands"), F.max("n_bytes").alias("n_bytes")
        )
    )


def _count_blocks(n_rows: Column, n_bytes: Column, tile_rows: int) -> Column:
    """Return the number of blocks needed for the given row count and byte size."""
    return F.least(
        n_rows, F.ceil(F.greatest(n_rows / tile_rows, n_bytes / TILE_BYTES))
    ).cast("int")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components.toDF("doc_id", "component_id"), ["doc_id"])
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per neighbourhood, or two independently salted tiles per member if it is oversized."""
    salted = [
        F.xxhash64(
            "leader", F.lit(n), random_index(F.col("blocks"), n, "leader", "doc_id")
        )
        for n in (1, 2)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array(F.xxhash64("leader"))).otherwise(
        F.array(*salted)
    )
    assignments = members.withColumn("tile", F.explode(tiles))
    return assignments.withColumns(
        {"component_id": F.col("doc_id"), "side": F.col("doc_id")}
    )


def _assign_remaining_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles that cover an oversized neighbourhood's pairs, except those within its largest component.

    Members outside that component (*loose* members) go to the first blocks, and the component to the remaining ones.
    Each loose block is paired with itself and every later block.
    """
    members = materialize(members)
    sizes = members.groupBy("leader", "component_id").agg(
        F.count("*").alias("rows"), F.sum("n_bytes").alias("size")
    )
    largest = F.max(F.struct("rows", "size", "component_id"))
    plans = sizes.groupBy("leader").agg(
        largest["component_id"].alias("main"),
        _count_blocks(largest["rows"], largest["size"], tile_rows).alias("main_blocks"),
        _count_blocks(
            F.sum("rows") - largest["rows"], F.sum("size") - largest["size"], tile_rows
        ).alias("loose_blocks"),
    )
    with_plan = lookup_join(
        members,
        materialize(plans.filter(F.col("loose_blocks") > 0)),
        ["leader"],
        "inner",
    )

    is_loose = F.col("component_id") != F.col("main")
    n_loose = F.col("loose_blocks")
    n_main = F.col("main_blocks")
    block = F.when(is_loose, random_index(n_loose, 3, "doc_id")).otherwise(
        n_loose + random_index(n_main, 3, "doc_id")
    )
    paired_blocks = index_range(F.when(is_loose, n_loose + n_main).otherwise(n_loose))
    assignments = with_plan.withColumn("own", block).withColumn(
        "other", F.explode(paired_blocks)
    )
    tile = F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), F.col("doc_id")).otherwise(
        F.col("own")
    )
    return assignments.withColumns({"tile": tile, "side": side})


def _find_edges(
    texts: DataFrame, assignments: DataFrame, test: SimilarityTest
) -> DataFrame:
    """Join texts to their tiles and find edges between rows of a tile that differ in both side and component."""
    assignments = assignments.select(
        "doc_id", "tile", "side", "component_id", "bands", "n_bytes"
    )
    n_tasks = task_count(
        texts.sparkSession,
        assignments.agg(F.sum("n_bytes")).first()[0] or 0,
        1 << 18,
        4 * TILE_BYTES,
    )
    # Tile sizes are skewed, so range partitioning balances the tasks better than hash partitioning.
    assignments = materialize(
        assignments.repartitionByRange(n_tasks, "tile").withColumn(
            "task", F.spark_partition_id()
        )
    )
    tiles = lookup_join(texts, assignments, ["doc_id"], "inner").repartitionById(
        max(assignments.rdd.getNumPartitions(), 1), "task"
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in align_batches_to_groups(iter_chunks(batches), "tile"):
            pairs = to_numpy(rows["doc_id"])[
                np.array(list(_find_edges_in_tiles(rows, test)), np.int64).reshape(
                    -1, 2
                )
            ]
            yield pa.record_batch({"one": pairs[:, 0], "other": pairs[:, 1]})

    return tiles.sortWithinPartitions("tile", "component_id", "doc_id").mapInArrow(
        find_partition_edges, "one bigint, other bigint"
    )


def _find_edges_in_tiles(
    rows: pa.Table, test: SimilarityTest
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similarity graph in a batch of complete tiles, as pairs of row indices."""
    shingles = ShingleSets.of(rows["text"], test.shingle_words)
    keys = test.band_keys(shingles)
    evidence = test.evidence(shingles)
    tiles, sides, bands, components = (
        to_numpy(rows[name]) for name in ("tile", "side", "bands", "component_id")
    )
    labels = np.cumsum(mark_run_starts(tiles, components))
    for left, right in _pairs_by_distance(tiles):
        needs_check = (labels[left] != labels[right]) & (sides[left] != sides[right])
        left = left[needs_check]
        right = right[needs_check]
        # A pair that shares several bands is tested only in the neighbourhood of its first matching band.
        band_matches = keys[left] == keys[right]
        is_candidate = band_matches.any(axis=1) & (
            bands[left] >> band_matches.argmax(axis=1) & 1 == 1
        )
        for src, dst in zip(
            *test.prune(evidence, left[is_candidate], right[is_candidate]), strict=True
        ):
            if labels[src] != labels[dst] and test.verify(shingles[src], shingles[dst]):
                labels[labels == labels[dst]] = labels[src]
                yield src, dst


def _pairs_by_distance(tiles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within each tile in bounded batches, by increasing index distance.

    The first few batches usually connect a cluster, which lets the caller skip its remaining pairs.
    """
    starts, sizes = find_runs(mark_run_starts(tiles))
    rows = np.arange(len(tiles))
    rows_after = np.repeat(starts + sizes, sizes) - rows - 1
    offset = 0
    while len(active := rows[rows_after > offset]):
        step = max(1, min(offset, PAIRS_PER_BATCH // len(active)))
        pair_counts = np.minimum(rows_after[active] - offset, step)
        yield np.repeat(active, pair_counts), concat_ranges(
            active + offset + 1, pair_counts
        )
        offset += step
