"""Exact maximum inner product search over integer vectors, using pivot-based pruning.

The index stores each vector's distance to a set of pivots. By the triangle inequality, the distance between a query and
a vector is at least the difference of their distances to any pivot. The largest such difference gives an upper bound on
the inner product, since q . x = (|q|^2 + |x|^2 - d(q, x)^2) / 2. Candidates are evaluated in descending order of that
bound until it falls below the k-th best score. Pruning depends on the data: it is effective for clustered vectors, but
rarely helps when vectors are spread uniformly over many dimensions. The result is exact either way.

The same bound applies to blocks of rows with similar distances. A query searches its most promising block first, and
then only blocks whose bound reaches the k-th score found there. Blocks are stored in the shared directory, so a search
shuffles only the queries and their matches.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, index_range
from fitloom.functions.randomness import random_index
from fitloom.llm.runs import from_lists, to_lists
from fitloom.llm.sampling import bounded_sample
from fitloom.llm.spool import Spool
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.rows import top_per_group
from fitloom.operators.linalg.blocks import batch_writer, cogroup_tiles, to_numpy
from fitloom.runtime import materialize, task_count

BLOCK_ROWS = 16_384
QUERY_ROWS = 16_384

_BLOCKS_SCHEMA = "block bigint, file string, low array<double>, high array<double>"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE = np.iinfo(np.int64).min
_QUERIES_PER_BATCH = 32
_CANDIDATES_PER_BATCH = 128


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Return floor(scale * x) for each element, or null if any element is null, non-finite or overflows a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63),
        F.transform(scaled, lambda x: F.floor(x)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """A vector index. `blocks` lists each block's file in `spool` and its min/max distance to each of the `pivots`."""

    pivots: np.ndarray
    spool: Spool
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 32,
        sample_rows: int = 2_048,
        block_rows: int = BLOCK_ROWS,
    ) -> PivotIndex:
        """Build an index from (id, vector) rows, where vectors are integer arrays.

        Pivots are selected by farthest-first traversal of at most `sample_rows` rows and only affect performance. Rows
        with a null id, vector or element are dropped, duplicate rows are removed, and shorter vectors are zero-padded.
        Other columns are ignored. Rows are sorted by nearest pivot and split into blocks by position, so block size
        stays bounded even when many rows have the same vector.
        """
        valid_df = materialize(_filter_valid_vectors(vectors))
        spool = Spool(vectors.sparkSession, "index")
        to_batch = batch_writer(_BLOCKS_SCHEMA)
        sample = bounded_sample(valid_df, sample_rows, "id", "vector").toArrow()
        pivot_vectors = _select_pivots(
            _to_matrix(sample["vector"]).astype(float), pivots
        )

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                part for batch in batches for part in _split_evenly(batch, block_rows)
            ):
                points = _to_matrix(block["vector"])
                distances = _pivot_distances(points, pivot_vectors)
                file = spool.put((to_numpy(block["id"]), points, distances))
                ranges = {
                    "low": distances.min(axis=1)[None],
                    "high": distances.max(axis=1)[None],
                }
                yield to_batch({"block": block["serial"][:1], "file": [file], **ranges})

        pivot_dists = F.slice("distances", 2, len(pivot_vectors))
        sort_keys = {
            "nearest": F.array_position(pivot_dists, F.array_min(pivot_dists)),
            "gap": F.array_min(pivot_dists),
        }
        keyed = (
            _with_distances(valid_df, pivot_vectors)
            .withColumns(sort_keys)
            .drop("distances")
        )
        n_tasks = task_count(
            vectors.sparkSession, valid_df.count(), block_rows / 16, 16 * block_rows
        )
        ordered = (
            keyed.repartitionByRange(n_tasks, *sort_keys, "id")
            .distinct()
            .sortWithinPartitions(*sort_keys, "id")
        )
        numbered = ordered.withColumn("serial", F.monotonically_increasing_id())
        return cls(
            pivot_vectors,
            spool,
            materialize(numbered.mapInArrow(write_blocks, _BLOCKS_SCHEMA)),
        )

    def search(
        self, queries: DataFrame, k: int, query_rows: int = QUERY_ROWS
    ) -> DataFrame:
        """Return the top k matches for each (id, vector) query as (query_id, rank, vec_id, score).

        Rows with the query's own id are excluded. Ranks start at 1, and ties go to the smaller id. Queries are cleaned
        like indexed rows, and queries with the same id are ranked together. Pairs whose inner product overflows a long
        are dropped. The result is empty if either the index or `queries` is empty.
        """
        first_matches, remaining_visits = self.first_visits(queries, k, query_rows)
        matches = first_matches.union(self._visit(remaining_visits, k, query_rows))
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def first_visits(
        self, queries: DataFrame, k: int, query_rows: int = QUERY_ROWS
    ) -> tuple[DataFrame, DataFrame]:
        """Return the matches from each query's most promising block, and the (query, block) pairs left to search."""
        probes = _with_distances(_filter_valid_vectors(queries).distinct(), self.pivots)
        probes = materialize(
            probes.withColumn("probe", F.monotonically_increasing_id())
        )
        candidates = _select_candidate_blocks(
            probes.withColumn("needed", F.lit(np.inf)), self.blocks, query_rows
        )
        first_blocks = top_per_group(
            candidates, ["probe"], [F.desc("promise"), "first"], 1
        ).select(*probes.columns, "first")
        first_blocks = materialize(first_blocks.withColumnRenamed("first", "block"))
        matches = materialize(
            _top_k_matches(self._visit(first_blocks, k, query_rows), k)
        )

        thresholds = (
            matches.filter(F.col("rank") == k)
            .select("query_id", F.col("score").cast("double"))
            .toDF("id", "needed")
        )
        with_threshold = materialize(
            lookup_join(first_blocks, thresholds, ["id"]).fillna({"needed": -np.inf})
        )
        eligible = _select_candidate_blocks(with_threshold, self.blocks, query_rows)
        remaining = materialize(
            eligible.select(
                *probes.columns, F.array_remove("open", F.col("block")).alias("open")
            )
        )
        return matches.drop("rank"), remaining.withColumn(
            "block", F.explode("open")
        ).drop("open")

    def _visit(self, visits: DataFrame, k: int, query_rows: int) -> DataFrame:
        """Return each query's top k matches in its `block`. Queries for a hot block are salted across several tasks."""
        spool = self.spool
        to_batch = batch_writer(_MATCHES_SCHEMA)

        def search_tile(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                map(
                    to_batch,
                    _search_block(tile, *spool.get(tile["file"][0].as_py()), k),
                )
            )

        salt_counts = visits.groupBy("block").agg(
            F.ceil(F.count("*") / query_rows).alias("parts")
        )
        salt_counts = materialize(
            salt_counts.join(self.blocks.select("block", "file"), "block")
        )
        salted = lookup_join(visits, salt_counts, ["block"]).withColumn(
            "part", random_index(F.col("parts"), 1, "probe")
        )
        tiles = salted.repartition(
            2 * (salt_counts.agg(F.sum("parts")).first()[0] or 1), "block", "part"
        )
        return tiles.groupBy("block", "part").applyInArrow(search_tile, _MATCHES_SCHEMA)


def _split_evenly(batch: pa.RecordBatch, max_rows: int) -> list[pa.RecordBatch]:
    """Split a batch into evenly sized blocks of at most `max_rows` rows.

    A small remainder would be a poor block to search first, since it could have fewer than k rows.
    """
    offsets = (
        np.linspace(0, len(batch), math.ceil(len(batch) / max_rows) + 1)
        .astype(int)
        .tolist()
    )
    return [batch[start:end] for start, end in itertools.pairwise(offsets)]


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _select_candidate_blocks(
    probes: DataFrame, block_stats: DataFrame, query_rows: int
) -> DataFrame:
    """Compare queries with each block's pivot distance ranges, one bounded group of blocks at a time.

    For each query and group, return the best block to search (`first`), its estimated score (`promise`), and the
    blocks (`open`) whose upper bound reaches the query's score threshold (`needed`).
    """

    def score_blocks(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        queries, block_ids = queries.slice(
            0, len(queries) if len(blocks) else 0
        ), to_numpy(blocks["block"])
        low, high, distances = (
            to_numpy(values).T
            for values in (blocks["low"], blocks["high"], queries["distances"])
        )
        results = {"first": [], "promise": [], "open": []}
        for batch in (
            slice(start, start + _QUERIES_PER_BATCH)
            for start in range(0, len(queries), _QUERIES_PER_BATCH)
        ):
            estimates = score_bounds(distances[:, batch], (low + high) / 2)
            is_candidate = (
                block_bounds(distances[:, batch], low, high)
                >= to_numpy(queries["needed"][batch])[:, None]
            )
            results["first"].extend(block_ids[estimates.argmax(axis=1)])
            results["promise"].extend(estimates.max(axis=1))
            results["open"].extend(block_ids[mask] for mask in is_candidate)
        result_batch = to_batch(results)
        return pa.table(
            [*queries.select(probe_cols).columns, *result_batch.columns],
            [*probe_cols, *result_batch.column_names],
        )

    result_schema = "first bigint, promise double, open array<bigint>"
    probe_cols = probes.columns
    to_batch = batch_writer(result_schema)
    n_parts = max(math.ceil(probes.count() / query_rows), 1)
    n_groups = max(math.ceil(block_stats.count() / BLOCK_ROWS), 1)
    left = _assign_block_pairs(probes, "part", n_parts, "group", n_groups)
    right = _assign_block_pairs(block_stats, "group", n_groups, "part", n_parts)
    schema = f"{probes.schema.toNullable().toDDL()}, {result_schema}"
    return cogroup_tiles(
        left, right, ["part", "group"], n_parts * n_groups, score_blocks, schema
    )


def _visit(visits: DataFrame, blocks: DataFrame, k: int, query_rows: int) -> DataFrame:
    """Return each query's top k matches in its `block`. Hot blocks are replicated across several tasks."""
    to_batch = batch_writer(_MATCHES_SCHEMA)

    def search_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty_batch = to_batch({"query_id": [], "vec_id": [], "score": []})
        return pa.Table.from_batches(
            [empty_batch, *map(to_batch, _search_block(queries, rows, k))]
        )

    salt_counts = materialize(
        visits.groupBy("block").agg(
            F.ceil(F.count("*") / query_rows).cast("int").alias("parts")
        )
    )
    left, right = (
        lookup_join(side, salt_counts, ["block"], "inner") for side in (visits, blocks)
    )
    left = left.withColumn("part", random_index(F.col("parts"), 1, "probe").cast("int"))
    right = right.withColumn("part", F.explode(index_range(F.col("parts"))))
    n_tiles = salt_counts.agg(F.sum("parts")).first()[0] or 1
    return cogroup_tiles(
        left, right, ["block", "part"], n_tiles, search_tile, _MATCHES_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _assign_block_pairs(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    assigned = df.withColumn(
        block_col, random_index(n_blocks, 1, *df.columns).cast("int")
    )
    return assigned.withColumn(other_col, F.explode(index_range(n_other_blocks)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def _select_pivots(points: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin, whose distances are the vector norms."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per pivot and one column per point."""
    points, padded_pivots = _pad_to_same_width(points.astype(float), pivots)
    return np.array([np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots])


def _with_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vectors: pa.Array) -> pa.Array:
        return to_lists(
            _pivot_distances(_to_matrix(vectors), pivots).T.ravel(),
            np.full(len(vectors), len(pivots)),
        )

    return df.withColumn(
        "distances", F.arrow_udf(compute_distances, "array<double>")("vector")
    )


def score_bounds(query_distances: np.ndarray, row_distances: np.ndarray) -> np.ndarray:
    """Return an upper bound on the inner product of every (query, row) pair, based on their pivot distances.

    Both arguments have one row per pivot, with the origin first. The bound includes a margin for rounding error.
    """
    min_distances = np.zeros((query_distances.shape[1], row_distances.shape[1]))
    for query_to_pivot, row_to_pivot in zip(
        query_distances, row_distances, strict=True
    ):
        np.maximum(
            min_distances,
            np.abs(query_to_pivot[:, None] - row_to_pivot),
            out=min_distances,
        )
    return _inner_product_bounds(query_distances[0], row_distances[0], min_distances)


def block_bounds(
    query_distances: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return upper bounds like `score_bounds`, for blocks whose pivot distances all lie between `low` and `high`."""
    min_distances = np.zeros((query_distances.shape[1], low.shape[1]))
    for query_to_pivot, nearest, farthest in zip(
        query_distances[:, :, None], low, high, strict=True
    ):
        np.maximum(
            min_distances,
            np.maximum(nearest - query_to_pivot, query_to_pivot - farthest),
            out=min_distances,
        )
    return _inner_product_bounds(query_distances[0], high[0], min_distances)


def _inner_product_bounds(
    query_norms: np.ndarray, row_norms: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    return (
        (query_norms[:, None] ** 2 + row_norms**2) * (1 + 1e-9) - min_distances**2
    ) / 2


def _search_block(
    queries: pa.Table,
    row_ids: np.ndarray,
    points: np.ndarray,
    row_distances: np.ndarray,
    k: int,
) -> Iterator[dict[str, np.ndarray]]:
    query_vectors, points = _pad_to_same_width(_to_matrix(queries["vector"]), points)
    query_ids = to_numpy(queries["id"])
    query_distances = np.ascontiguousarray(to_numpy(queries["distances"]).T)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        bounds = score_bounds(query_distances[:, batch], row_distances)
        scores, ids, _ = search_top_k(
            query_vectors[batch], query_ids[batch], points, row_ids, bounds, k
        )
        is_match = scores != _NO_SCORE
        yield {
            "query_id": query_ids[batch][is_match.nonzero()[0]],
            "vec_id": ids[is_match],
            "score": scores[is_match],
        }


def search_top_k(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top k scores and ids, and the total number of inner products evaluated.

    Candidates are evaluated in batches, by descending upper bound. A query stops once its next bound is strictly below
    its k-th score; a candidate with an equal bound could still win a tie with a smaller id.
    """
    order = np.argsort(-bounds, axis=1)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    may_overflow = (
        np.abs(queries).sum(axis=1, dtype=float).max() * np.abs(rows).max(initial=0)
        >= 2.0**63
    )
    active, n_evaluated = np.arange(len(queries)), 0
    for start in range(0, len(rows), _CANDIDATES_PER_BATCH):
        active = active[bounds[active, order[active, start]] >= best_scores[active, -1]]
        if not len(active):
            break
        candidates = order[active, start : start + _CANDIDATES_PER_BATCH]
        scores = np.einsum("qcd,qd->qc", rows[candidates], queries[active])
        scores[row_ids[candidates] == query_ids[active, None]] = _NO_SCORE
        if may_overflow:
            scores[
                np.abs(
                    np.einsum(
                        "qcd,qd->qc", rows[candidates], queries[active], dtype=float
                    )
                )
                >= 2.0**63
            ] = _NO_SCORE
        scores = np.hstack([best_scores[active], scores])
        ids = np.hstack([best_ids[active], row_ids[candidates]])
        top_k = np.lexsort((ids, ~scores))[:, :k]
        best_scores[active], best_ids[active] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        n_evaluated += candidates.size
    return best_scores, best_ids, n_evaluated
