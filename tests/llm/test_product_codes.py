import collections
import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.llm.bounded_assignment import reassign, scan
from fitloom.llm.product_codes import compress
from fitloom.llm.queries import embedding_codes
from tests.llm.support import make_documents, sorted_rows
from tests.support import write_table

VECTOR_SCHEMA = "id bigint, vector array<double>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, parts=8, entries=16, rounds=6, scale=4_096):
    """Return (id, code, error) per valid row and the codebooks, computing every distance with Python integers."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max(len(vector) for _, vector in valid_rows) / parts)
    int_vectors = [
        [math.floor(scale * x) for x in vector] + [0] * (parts * width - len(vector))
        for _, vector in valid_rows
    ]
    assignments, codebooks = [], []
    for part in range(parts):
        subvectors = [
            vector[part * width : (part + 1) * width] for vector in int_vectors
        ]
        codebook = subvectors[:entries]
        for iteration in range(rounds + 1):
            nearest = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(x, centroid, strict=True)), n)
                    for n, centroid in enumerate(codebook)
                )
                for x in subvectors
            ]
            for centroid_id in (
                {centroid_id for _, centroid_id in nearest}
                if iteration < rounds
                else ()
            ):
                members = [
                    x
                    for x, (_, assigned_id) in zip(subvectors, nearest, strict=True)
                    if assigned_id == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(values) // len(members) for values in zip(*members, strict=True)
                ]
        assignments.append(nearest)
        codebooks.append(codebook)
    by_row = zip(valid_rows, zip(*assignments, strict=True), strict=True)
    return [
        (row[0], bytes(n for _, n in matches), sum(error for error, _ in matches))
        for row, matches in by_row
    ], codebooks


def assert_matches_brute_force(spark, rows, **settings):
    result = compress(
        make_documents(spark, rows, VECTOR_SCHEMA, ["code", "error", "row", "key"]),
        "id",
        "vector",
        **settings,
    )
    expected, codebooks = brute_force(rows, **settings)
    assert result.rows.columns == ["id", "row", "key", "code", "error"]
    assert result.quantizer.codebooks.tolist() == codebooks
    expected_int64 = [
        (key, code, error if error < 2**63 else None) for key, code, error in expected
    ]
    assert sorted_rows(
        result.rows.select("id", "code", "error").collect()
    ) == sorted_rows(expected_int64)
    return result


def test_ties_duplicates_and_invalid_rows_over_many_iterations(spark):
    rows = list(
        enumerate(np.random.default_rng(0).uniform(-3, 3, (200, 6)).tolist(), 10)
    )
    rows += [(1, [1.0] * 6)] * 2 + [
        (None, [2.0] * 6),
        (2, []),
        (3, [-0.5]),
        (3, [-1.5] * 5),
    ]
    rows += [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [math.nan]),
        (-4, [0.0, -math.inf] * 9),
    ]
    assert_matches_brute_force(spark, rows, parts=4, entries=7, rounds=11, scale=1)


def test_results_are_exact_when_squared_components_overflow(spark):
    values = np.random.default_rng(1).normal(size=(30, 4)) * 10.0 ** np.resize(
        [0, 0, 0, 6, 38], (30, 1)
    )
    assert_matches_brute_force(
        spark, list(enumerate(values.tolist())), parts=2, entries=5, rounds=3
    )


@pytest.mark.parametrize(
    "rows", [[(5, [0.25] * 8)], [(1, [])], [(n, [n / 7] * 16) for n in range(3)]]
)
def test_fewer_rows_than_centroids(spark, rows):
    assert_matches_brute_force(spark, rows, rounds=1)


def test_empty_table(spark):
    vectors_df = make_documents(spark, [(1, None)], VECTOR_SCHEMA)
    compressed_df, quantizer, _ = compress(vectors_df, "id", "vector")
    assert (compressed_df.count(), quantizer.codebooks.size) == (0, 0)
    assert vectors_df.select(quantizer.encode("vector")).first()[0] is None


def test_bounds_prune_most_scans_and_reported_error_matches_reconstruction(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(6, 8))[np.arange(600) % 6] + rng.normal(0, 0.2, (600, 8))
    rows = list(enumerate(values.tolist()))
    compressed_df, quantizer, scan_fractions = assert_matches_brute_force(
        spark, rows, parts=2, entries=6
    )
    assert scan_fractions[0] == 1
    assert max(scan_fractions[2:]) < 0.2

    vectors_df = make_documents(
        spark, [*rows, (600, None), (601, [0.0] * 9)], VECTOR_SCHEMA
    )
    encoded_df = vectors_df.select("id", quantizer.encode("vector").alias("code"))
    decoded = sorted(
        encoded_df.withColumn("vector", quantizer.decode("code")).collect()
    )
    assert [tuple(row) for row in decoded[600:]] == [
        (600, None, None),
        (601, None, None),
    ]
    errors = (
        (
            np.floor(4_096 * values)
            - 4_096 * np.array([row.vector for row in decoded[:600]])
        )
        ** 2
    ).sum(axis=1)
    expected = [
        (row.id, row.code, int(error))
        for row, error in zip(decoded, errors, strict=False)
    ]
    assert sorted_rows(
        compressed_df.select("id", "code", "error").collect()
    ) == sorted_rows(expected)


def test_oscillating_centroid_does_not_trigger_rescan():
    points = np.array([[-1_000]])
    initial_codebook = np.array([[0], [100]])
    shifted_codebook = np.array([[0], [60]])
    history = [initial_codebook]
    bounds = scan(points, initial_codebook)
    # After three moves, the cumulative drift exceeds the distance margin of the point's assigned centroid.
    for codebook in [shifted_codebook, initial_codebook] * 5:
        history.append(codebook)
        bounds, num_scanned = reassign(points, bounds, history)
        assert num_scanned == 0
    assert bounds[["entry", "upper_round", "lower_round"]].tolist() == [(0, 0, 0)]
    bounds, num_scanned = reassign(points, bounds, [*history, np.array([[0], [-1]])])
    assert (num_scanned, bounds[["entry", "lower_round"]].tolist()) == (1, [(1, 11)])


@pytest.mark.parametrize("supplied", [True, False])
def test_job_matches_brute_force(spark, data_dir, tmp_path, supplied):
    synthetic_rows = [
        (n, None if n == 3 else [math.sin(n * k) for k in range(16)], n % 3 or None)
        for n in range(40)
    ]
    input_dir = (
        data_dir
        if supplied
        else write_table(tmp_path, "embeddings", EMBEDDING_SCHEMA, synthetic_rows)
    )
    embeddings = pq.read_table(f"{input_dir}/embeddings.parquet").to_pylist()
    rows, codebooks = brute_force(
        [(row["vec_id"], row["embedding"]) for row in embeddings]
    )
    labels = {row["vec_id"]: row["label"] for row in embeddings}
    error_by_label = collections.Counter()
    for key, _, error in rows:
        error_by_label[labels[key]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (key, code.hex(), error, error_by_label[labels[key]], digest)
        for key, code, error in rows
    ]
    assert sorted_rows(embedding_codes(spark, input_dir).collect()) == sorted_rows(
        expected
    )
