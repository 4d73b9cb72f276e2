import collections
import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.llm.importance import ImportanceModel
from fitloom.llm.ngram_buckets import NgramBuckets
from fitloom.llm.queries import resampled_documents
from fitloom.llm.ranking import merge_segments, with_ranks
from fitloom.runtime import local_table
from tests.llm.support import make_documents, prose, sorted_rows
from tests.support import read_pandas


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def ngram_buckets(text, num_buckets=10_000, max_n=3):
    words = extract_words(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def gumbel_noise(doc_id):
    hash_value = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


def brute_force(rows, targets, percent=5):
    features = [ngram_buckets(text) for _, text in rows]
    raw = collections.Counter(bucket for buckets in features for bucket in buckets)
    target = collections.Counter(
        bucket for text in targets for bucket in ngram_buckets(text)
    )
    raw_total = raw.total() + 10_000
    target_total = target.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000 * math.log((target[b] + 1) * raw_total / ((raw[b] + 1) * target_total))
        )
        for b in raw
    }
    results, candidates = [], []
    for (doc_id, text), buckets in zip(rows, features, strict=True):
        weight = sum(map(log_ratios.get, buckets))
        results.append(
            [
                doc_id,
                len(buckets),
                weight,
                None if doc_id is None else weight + gumbel_noise(doc_id),
                None,
            ]
        )
        if doc_id is not None and len(extract_words(text)) >= 20:
            candidates.append(results[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return sorted_rows(results)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aZ9_ \x00é😀É\n@[`{/:", max_size=40) | st.text(max_size=9),
        min_size=1,
        max_size=6,
    )
)
def test_combined_checksums_match_crc32_of_ngram_strings(texts):
    actual = [[] for _ in texts]
    for rows, buckets in NgramBuckets(1 << 31, longest=4).of(
        pa.array(texts, pa.string())
    ):
        for row, bucket in zip(rows, buckets, strict=True):
            actual[row].append(bucket)
    assert actual == [ngram_buckets(text, 1 << 31, 4) for text in texts]


@pytest.mark.parametrize("run_rows", [10, 1_000_000])
def test_edge_cases_match_brute_force(spark, run_rows):
    rows = [
        (seed - 20, prose(15 + seed, seed, "bb" if seed % 3 else "aa"))
        for seed in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " ?! "),
        (203, "É é A_a"),
        (204, prose(200_000, 1)),
    ]
    rows += [(206, prose(30, 7))] * 3 + [
        (None, prose(30, 8)),
        (205, "x" * 70_000 + " y"),
    ]
    targets = [prose(3_000, 500), None, "", prose(30, 7), prose(30, 7)]
    documents = make_documents(
        spark, rows, clashing=["weight", "score", "rank", "row", "n_words"]
    )
    model = ImportanceModel.fit(documents, make_documents(spark, enumerate(targets)))
    actual = model.resample(documents, share=0.29, run_rows=run_rows).drop("n_words")
    assert sorted_rows(actual.collect()) == brute_force(rows, targets, 29)


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(doc_id, prose(20, 0)) for doc_id in range(600)]
    documents = make_documents(spark, rows)
    actual = (
        ImportanceModel.fit(documents, documents)
        .resample(documents, share=1, run_rows=100)
        .collect()
    )
    assert len({row.score for row in actual}) < len(rows)
    assert [
        row.rank for row in sorted(actual, key=lambda row: (-row.score, row.doc_id))
    ] == list(range(1, 601))


def test_resampling_follows_target_distribution(spark):
    documents = make_documents(
        spark,
        [(seed, prose(80, seed, "aa" if seed % 5 else "cc")) for seed in range(200)],
    )
    model = ImportanceModel.fit(
        documents, make_documents(spark, [(0, prose(5_000, 999, "cc"))])
    )
    sampled = model.resample(documents, share=0.2).dropna().collect()
    assert sorted(row.doc_id for row in sampled) == list(range(0, 200, 5))


@pytest.mark.parametrize(
    ("rows", "targets"), [([], []), ([], ["a b"]), ([(1, prose(30, 0))], [])]
)
def test_empty_tables(spark, rows, targets):
    documents = make_documents(spark, rows)
    actual = ImportanceModel.fit(
        documents, make_documents(spark, enumerate(targets))
    ).resample(documents)
    assert sorted_rows(actual.drop("n_words").collect()) == brute_force(rows, targets)


def test_ranks_are_exact_for_extreme_keys_and_colliding_column_names(spark):
    rng = random.Random(0)
    extremes = [-(2**63), -256, -1, 0, 1, 256, 2**63 - 1]
    rows = [(rng.choice(extremes), rng.choice(extremes), "other") for _ in range(500)]
    df = local_table(spark, rows, "key_1 bigint, row bigint, rank string").repartition(
        5
    )
    ranked = sorted(
        with_ranks(df, ["key_1", "row"], run_rows=40).collect(),
        key=lambda row: row.rank,
    )
    assert list(map(tuple, ranked)) == [
        (*row[:2], rank) for rank, row in enumerate(sorted(rows), 1)
    ]


@pytest.mark.parametrize("key", ["0", "id", "if(id % 3 = 0, 7, xxhash64(id))"])
def test_merge_segments_are_at_most_twice_the_target_size(spark, key):
    df = spark.range(20_000, numPartitions=37).select(
        "id", F.expr(key).cast("bigint").alias("key")
    )
    sizes = [
        size
        for _, size in merge_segments(df, run_rows=1_000)
        .groupBy("segment")
        .count()
        .collect()
    ]
    assert sum(sizes) == 20_000
    assert max(sizes) <= 2_000


def test_job_matches_brute_force(spark, data_dir):
    rows = read_pandas(data_dir, "documents")[["doc_id", "text"]].values.tolist()
    result = resampled_documents(spark, data_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert sorted_rows(result.collect()) == brute_force(
        rows, read_pandas(data_dir, "benchmark").text
    )
