"""Exact all-pairs cosine similarity search over documents, without a full cross join.

Three steps reduce the search space without dropping any pair that meets the threshold:

1. Deduplication: identical documents are searched only once.
2. Prefix filtering: with terms ordered from rare to common, two similar documents must share a term while most of both
   norms still remains (Bayardo et al., 2007). Candidates are generated only from these prefix terms, never from the
   common ones. Hot terms are split by applying the same bound to the next term that the documents must share.
3. Sketch filtering: hashing terms into buckets and keeping only the bucket norms gives an upper bound on the cosine.
   These compact sketches are compared during candidate generation, so very few false positives are emitted.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.base import index_range
from fitloom.operators.frames.joins import (
    drop_matching,
    keep_matching,
    lookup_join,
    salted_join,
)
from fitloom.operators.linalg.blocks import (
    Block,
    batch_writer,
    cogroup_tiles,
    to_block,
    to_numpy,
)
from fitloom.operators.linalg.sparse import compress, entry_row_indices
from fitloom.operators.text.weighting import document_frequencies, term_rows
from fitloom.runtime import materialize, task_count

COSINE_DECIMALS = 9
TILE_ROWS = 1_024

_BANDS = 8
_BUCKETS = 256
_HOT_TERM_TILES = 4
_QUANTISATION_LEVELS = np.linspace(0, 1, 256, dtype=np.float32) ** 2
_STRIP_ROWS = 128
_MAX_DENSE_VALUES = 1 << 20
_FLOAT32_TOLERANCE = 1e-4
_PAIR_SCHEMA = "id_a bigint, id_b bigint"
_PAIR_SUFFIXES = ("_a", "_b")


def cosine_pairs(
    documents: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (id_a, id_b, cosine), with id_a < id_b, for pairs of (id, bag) rows whose cosine meets `threshold`."""
    if threshold <= 0:
        raise ValueError("A threshold of 0 or less asks for every pair of documents.")
    documents = materialize(
        documents.withColumn("content", F.sha2(F.to_json("bag"), 256))
    ).filter(F.size("bag") > 0)
    canonical = materialize(
        documents.groupBy("content").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    deduped = documents.join(canonical, "id", "left_semi").select("id", "bag")

    cutoff = threshold - 10.0**-COSINE_DECIMALS
    candidates = materialize(
        _candidate_pairs(
            build_prefix_postings(deduped, cutoff, tile_rows), cutoff, tile_rows
        )
    )
    scored = _with_cosine(candidates, documents, tile_pairs=8 * tile_rows)
    similar = scored.filter(F.round("cosine", COSINE_DECIMALS) >= threshold)
    self_pairs = canonical.filter(F.col("copies") > 1).select("id", "id", F.lit(1.0))
    id_mapping = lookup_join(
        documents.select("content", F.col("id").alias("copy")),
        canonical,
        ["content"],
        "inner",
    )
    return _expand_duplicate_pairs(
        materialize(similar.union(self_pairs)),
        materialize(id_mapping.select("id", "copy")),
    )


def build_prefix_postings(
    documents: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each document's prefix terms with its sketch and the squared norm fraction from that term on (`ahead`)."""
    squares = (F.col("term_count") * F.col("term_count")).cast("double")
    rare_first = Window.partitionBy("id").orderBy("documents", "term")
    squared_norm = F.sum(squares).over(
        rare_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefix_sum = (
        F.sum(squares).over(rare_first.rowsBetween(Window.unboundedPreceding, 0))
        - squares
    )
    terms = term_rows(documents, "id", document_frequencies(documents)).withColumns(
        {
            "hash": F.xxhash64("term"),
            "mass": squares / squared_norm,
            "ahead": 1 - prefix_sum / squared_norm,
        }
    )
    is_prefix_term = (F.col("ahead") >= threshold**2) & (F.col("documents") > 1)
    grouped = terms.groupBy("id").agg(
        F.collect_list(F.when(is_prefix_term, F.struct("hash", "ahead", "mass"))).alias(
            "leading"
        ),
        F.collect_list(F.struct("hash", "mass")).alias("cells"),
    )
    sketch = F.arrow_udf(_build_sketches, "binary")("cells.hash", "cells.mass")
    with_sketch = materialize(grouped.select("id", "leading", sketch.alias("sketch")))
    postings = with_sketch.select("id", "sketch", F.inline("leading"))
    return _split_hot_terms(
        postings, terms.filter(F.col("documents") > 1), threshold, tile_rows
    )


def _split_hot_terms(
    postings: DataFrame, shared_terms: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Split a hot term by pairing it with later terms, if that produces fewer rows than replicating it across tiles.

    If this is the first term two documents share, nothing else contributes to their cosine before the second shared
    term. This term's mass plus the mass from the second term onwards must therefore still meet the threshold. A
    trailing sentinel term handles documents that share no second term.
    """
    hot_terms = materialize(
        postings.groupBy("hash")
        .count()
        .filter(F.col("count") > _HOT_TERM_TILES * tile_rows)
    )
    if hot_terms.isEmpty():
        return postings.drop("mass")

    def is_second_term_candidate(term: Column) -> Column:
        is_later = (term["ahead"] <= F.col("ahead")) & (term["hash"] != F.col("hash"))
        return is_later & (term["ahead"] + F.col("mass") >= threshold**2)

    sentinel = F.struct(
        F.lit(0).cast("bigint").alias("hash"), F.lit(0.0).alias("ahead")
    )
    terms = shared_terms.groupBy("id").agg(
        F.array_append(F.collect_list(F.struct("hash", "ahead")), sentinel)
    )
    hot_postings = keep_matching(postings, hot_terms, ["hash"]).join(
        terms.toDF("id", "seconds").hint("merge"), "id"
    )
    hot_postings = hot_postings.withColumn(
        "seconds", F.filter("seconds", is_second_term_candidate)
    )
    should_split = F.avg(F.size("seconds")) < F.count("*") / tile_rows
    to_split = materialize(
        hot_postings.groupBy("hash")
        .agg(should_split.alias("pays_off"))
        .filter("pays_off")
    )

    pairs = keep_matching(hot_postings, to_split, ["hash"]).withColumn(
        "second", F.explode("seconds")
    )
    pairs = pairs.select(
        "id",
        "sketch",
        F.xxhash64("hash", "second.hash"),
        F.col("mass") + F.col("second.ahead"),
    )
    return materialize(
        drop_matching(postings, to_split, ["hash"])
        .select("id", "sketch", "hash", "ahead")
        .union(pairs)
    )


def _build_sketches(hashes: pa.Array, masses: pa.Array) -> pa.Array:
    """Compute each document's L2 norm per hash bucket, rounded up to one of 256 quadratically spaced levels."""
    block = compress(hashes, masses)
    buckets = entry_row_indices(block) * _BUCKETS + block["columns"] % _BUCKETS
    norms = np.sqrt(np.bincount(buckets, block["values"], len(hashes) * _BUCKETS)).clip(
        max=1
    )
    quantised = (
        np.searchsorted(_QUANTISATION_LEVELS, norms)
        .astype(np.uint8)
        .reshape(-1, _BUCKETS)
    )
    return pa.array([sketch.tobytes() for sketch in quantised], pa.binary())


def assign_tiles(postings: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Assign each posting to the tiles of its term, with one row per `tile`.

    Long posting lists are split into bands by `ahead`, and each band is hash-partitioned. Two partitions get a tile
    only if their maximum `ahead` values can jointly meet the threshold, and a posting goes only to tiles where it can.
    """
    banded = postings.withColumn("band", F.floor(F.col("ahead") * _BANDS))
    band_stats = banded.groupBy("hash", "band").agg(
        F.count("*").alias("rows"), F.max("ahead").alias("top")
    )
    band_entry = F.struct(
        "band",
        F.struct(F.ceil(F.col("rows") / tile_rows).cast("int").alias("parts"), "top"),
    )
    band_map = F.map_from_entries(F.collect_list(band_entry))
    term_stats = band_stats.groupBy("hash").agg(
        F.sum("rows").alias("rows"), band_map.alias("cuts")
    )
    joined = lookup_join(
        banded,
        materialize(term_stats.filter(F.col("rows") > tile_rows)),
        ["hash"],
        frequency="rows",
    )

    key = F.array(
        "band", F.pmod(F.xxhash64("id"), F.col("cuts")[F.col("band")]["parts"])
    )
    exploded = joined.select(
        "hash",
        "id",
        "ahead",
        "sketch",
        key.alias("own"),
        F.explode_outer("cuts").alias("band", "cut"),
    )
    can_match = F.col("ahead") * F.coalesce("cut.top", F.lit(1.0)) >= threshold**2
    replicas = exploded.filter(can_match).withColumn(
        "part", F.explode(index_range(F.coalesce("cut.parts", F.lit(1))))
    )
    key_pair = F.when(
        F.col("band").isNotNull(), F.sort_array(F.array("own", F.array("band", "part")))
    )
    return replicas.select(
        F.xxhash64("hash", key_pair).alias("tile"), "id", "ahead", "sketch"
    )


def _candidate_pairs(
    postings: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    write_batch = batch_writer(_PAIR_SCHEMA)

    def find_candidates(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("tile", "ascending"), ("ahead", "descending")])
        ids, tiles, tail_mass = (
            to_numpy(rows[name]) for name in ("id", "tile", "ahead")
        )
        sketches = np.frombuffer(b"".join(to_numpy(rows["sketch"])), np.uint8).reshape(
            -1, _BUCKETS
        )
        tile_offsets = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)]
        pairs = [
            start + local_pairs
            for start, end in itertools.pairwise(tile_offsets)
            for local_pairs in _filter_tile_pairs(
                sketches[start:end], tail_mass[start:end], threshold
            )
        ]
        id_a, id_b = np.sort(ids[np.vstack([np.zeros((0, 2), int), *pairs])], axis=1).T
        return pa.table(write_batch({"id_a": id_a, "id_b": id_b}))

    # Most tiles are tiny, so batch many of them into each UDF call.
    count = postings.count()
    num_partitions = task_count(
        postings.sparkSession, count, tile_rows, 500 * tile_rows
    )
    batched = assign_tiles(postings, threshold, tile_rows).withColumn(
        "lot", F.pmod("tile", F.lit(count // tile_rows + 1))
    )
    return (
        batched.repartition(num_partitions, "lot")
        .groupBy("lot")
        .applyInArrow(find_candidates, _PAIR_SCHEMA)
        .distinct()
    )


def _filter_tile_pairs(
    sketches: np.ndarray, tail_mass: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield row pairs that may meet the threshold. `tail_mass` must be descending, so a row's candidates come first."""
    ends = np.minimum(
        np.searchsorted(-tail_mass, -(threshold**2) / tail_mass, side="right"),
        np.arange(len(tail_mass)),
    )
    norms = _QUANTISATION_LEVELS.take(sketches)
    for start in range(0, len(tail_mass), _STRIP_ROWS):
        candidate_ends = ends[start : start + _STRIP_ROWS]
        if candidate_ends.any():
            upper_bounds = (
                norms[start : start + _STRIP_ROWS] @ norms[: candidate_ends.max()].T
            )
            rows, columns = np.nonzero(upper_bounds >= threshold - _FLOAT32_TOLERANCE)
            yield np.column_stack([start + rows, columns])[
                columns < candidate_ends[rows]
            ]


def _with_cosine(pairs: DataFrame, documents: DataFrame, tile_pairs: int) -> DataFrame:
    """Score candidate pairs in square tiles, so that a document in many pairs is shuffled only once per tile."""
    num_pairs = pairs.count()
    grid_size = math.isqrt(num_pairs // tile_pairs) + 1
    tile = F.pmod(F.xxhash64("id_a"), F.lit(grid_size)) * grid_size + F.pmod(
        F.xxhash64("id_b"), F.lit(grid_size)
    )
    tiled = pairs.withColumn("tile", tile)
    tile_doc_ids = tiled.select(
        "tile", F.explode(F.array("id_a", "id_b")).alias("id")
    ).distinct()
    bags = tile_doc_ids.join(documents, "id").select(
        "tile", "id", "bag.term", "bag.term_count"
    )

    schema = f"{_PAIR_SCHEMA}, cosine double"
    write_batch = batch_writer(schema)

    def score_tile(key: tuple, candidates: pa.Table, tile_bags: pa.Table) -> pa.Table:
        sorted_pairs = to_block(candidates.sort_by("id_a"))
        return pa.table(
            write_batch(
                sorted_pairs
                | {"cosine": _pair_cosines(sorted_pairs, tile_bags.sort_by("id"))}
            )
        )

    num_partitions = task_count(pairs.sparkSession, grid_size**2, 1, 100)
    return cogroup_tiles(tiled, bags, ["tile"], num_partitions, score_tile, schema)


def _pair_cosines(pairs: Block, bags: pa.Table) -> np.ndarray:
    """Compute cosines with sparse-dense dot products, densifying left documents over the tile vocabulary in chunks."""
    terms = pc.list_flatten(bags["term"]).combine_chunks().dictionary_encode()
    columns = to_numpy(terms.indices)
    counts = to_numpy(pc.list_flatten(bags["term_count"])).astype(np.float64)
    sizes = to_numpy(pc.list_value_length(bags["term"]))
    vocab_size = len(terms.dictionary)
    starts = np.cumsum(sizes) - sizes
    left_rows, right_rows = (
        np.searchsorted(to_numpy(bags["id"]), pairs[f"id{suffix}"])
        for suffix in _PAIR_SUFFIXES
    )

    def gather_entries(
        rows: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat dense indices, term counts and row offsets for `rows` placed in the given `slots`."""
        offsets = np.cumsum(sizes[rows]) - sizes[rows]
        positions = np.arange(sizes[rows].sum()) + (starts[rows] - offsets).repeat(
            sizes[rows]
        )
        return (
            slots.repeat(sizes[rows]) * vocab_size + columns[positions],
            counts[positions],
            offsets,
        )

    chunk_ids = (
        np.cumsum(sizes[right_rows] + vocab_size * (np.diff(left_rows, prepend=-1) > 0))
        // _MAX_DENSE_VALUES
    )
    dot_products = np.zeros(len(left_rows))
    for chunk in np.split(
        np.arange(len(left_rows)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        dense_rows, slots = np.unique(left_rows[chunk], return_inverse=True)
        dense = np.bincount(
            *gather_entries(dense_rows, np.arange(len(dense_rows)))[:2],
            len(dense_rows) * vocab_size,
        )
        indices, values, offsets = gather_entries(right_rows[chunk], slots)
        dot_products[chunk] = np.add.reduceat(dense[indices] * values, offsets)
    squared_norms = np.add.reduceat(counts**2, starts)
    return dot_products / np.sqrt(squared_norms[left_rows] * squared_norms[right_rows])


def _expand_duplicate_pairs(pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Expand pairs of canonical documents to all their duplicates, dropping only self-pairs and reversed pairs."""
    for suffix in _PAIR_SUFFIXES:
        pairs = salted_join(
            pairs, id_mapping.toDF(f"id{suffix}", f"copy{suffix}"), [f"id{suffix}"]
        )
    unique_pairs = pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("copy_a") < F.col("copy_b"))
    )
    return unique_pairs.select(
        F.least("copy_a", "copy_b").alias("id_a"),
        F.greatest("copy_a", "copy_b").alias("id_b"),
        "cosine",
    )
