import math

import numpy as np
import pytest

from fitloom.llm.pivot_search import PivotIndex, search_top_k, quantize, score_bounds
from fitloom.llm.queries import sql_equivalent, top_inner_products
from fitloom.runtime import local_table
from tests.llm.support import make_documents, sorted_rows
from tests.support import assert_same_table, run_sql

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def brute_force(rows, k):
    valid_rows = {
        (i, tuple(vector))
        for i, vector in rows
        if i is not None and vector is not None and None not in vector
    }
    for query_id, query in valid_rows:
        scores = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), i)
            for i, vector in valid_rows
            if i != query_id
        ]
        top_k = sorted(pair for pair in scores if abs(pair[0]) < 2**63)[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        )


def edge_case_rows():
    vectors = (
        np.random.default_rng(0).integers(-9, 10, (700, 3)).tolist() + [[9, 9, 9]] * 200
    )
    vectors += [
        [0, 0, 0],
        [],
        [50],
        [1, 2, 3, 400],
        None,
        [1, None, 2],
        [4 * 10**9, 1, 0],
        [4 * 10**9, 0, 1],
    ]
    return [*enumerate(vectors, -5), (None, [1, 1, 1]), (0, vectors[5])]


@pytest.mark.parametrize(("block_rows", "query_rows"), [(16_384, 16_384), (120, 400)])
def test_edge_case_rows_match_brute_force(spark, block_rows, query_rows):
    vectors_df = make_documents(
        spark,
        edge_case_rows(),
        VECTOR_SCHEMA,
        clashing=["distances", "score", "row_block"],
    )
    result_df = PivotIndex.build(
        vectors_df, pivots=6, sample_rows=50, block_rows=block_rows
    ).search(vectors_df, 4, query_rows)
    assert sorted_rows(result_df.collect()) == sorted_rows(
        brute_force(edge_case_rows(), 4)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [2])], [(1, [2]), (2, [-3]), (3, [-3])], [(1, []), (2, [])]]
)
def test_fewer_than_k_rows(spark, rows):
    vectors_df = local_table(spark, rows, VECTOR_SCHEMA)
    assert sorted_rows(
        PivotIndex.build(vectors_df).search(vectors_df, 10).collect()
    ) == sorted_rows(brute_force(rows, 10))


def test_bounds_hold_and_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 32)).repeat(100, axis=0) + rng.integers(
        -20, 20, (4_000, 32)
    )
    pivots = np.vstack([np.zeros(32), vectors[::100]])
    ids = np.arange(len(vectors))
    distances = np.linalg.norm(vectors - pivots[:, None], axis=2)
    bounds = score_bounds(distances[:, 1::200], distances)
    products = vectors[1::200] @ vectors.T
    scores, _, num_evaluated = search_top_k(
        vectors[1::200], -ids[1::200], vectors, ids, bounds, 10
    )
    assert (bounds >= products).all()
    assert (scores == -np.sort(-products)[:, :10]).all()
    assert num_evaluated < 0.1 * products.size


def test_search_prunes_most_blocks_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.choice([-300, 300], (20, 32))[np.arange(3_000) % 20] + rng.integers(
        -20, 20, (3_000, 32)
    )
    vectors_df = local_table(spark, enumerate(points), VECTOR_SCHEMA)
    index = PivotIndex.build(vectors_df, block_rows=75)
    queries_df = vectors_df.filter("id < 40")
    assert (
        index.first_visits(queries_df, 10)[1].count() < 0.1 * 40 * index.blocks.count()
    )
    products = points[:40] @ points.T
    np.fill_diagonal(products, -(10**9))
    actual = sorted(index.search(queries_df, 10).collect())
    assert [row.vec_id for row in actual] == np.argsort(-products, kind="stable")[
        :, :10
    ].ravel().tolist()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, vector array<float>"
    )
    actual = sorted(vectors_df.select("id", quantize("vector", 1024)).collect())
    assert [vector for _, vector in actual] == [[512, -1, 0], [], *[None] * 5]


def test_job_matches_sql_equivalent(spark, data_dir):
    expected = run_sql(data_dir, sql_equivalent("top_inner_products"))
    assert_same_table(top_inner_products(spark, data_dir).toArrow(), expected)
