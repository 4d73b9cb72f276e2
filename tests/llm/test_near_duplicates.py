import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm.components import connected_components
from fitloom.llm.minhash import ShingleSets, SimilarityTest, posterior_above
from fitloom.llm.near_duplicates import near_duplicate_groups
from fitloom.llm.queries import near_duplicate_components
from fitloom.llm.texts import hash_strings
from fitloom.runtime import local_table
from tests.llm.support import make_documents, edited, prose, sorted_rows, words
from tests.support import read_pandas


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, size, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [
            (doc_id, ngrams)
            for doc_id, ngrams in shingle_sets
            if ngrams and doc_id is not None
        ],
        2,
    )
    candidates = (pair for pair in pairs if 0.5 < len(pair[0][1]) / len(pair[1][1]) < 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in candidates
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    component_ids = reference_components(edges)
    return sorted_rows(
        (i, len(ngrams), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, ngrams in shingle_sets
    )


def edge_case_rows():
    original = words(150, 0)
    unique_words = [f"w{i}" for i in range(22)]
    texts = [
        None,
        None,
        "",
        " \n",
        " \n",
        "One",
        "one\t",
        "one two",
        "ONE  two",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
        "la " * 5_000,
        "la la la",
    ]
    texts += [prose(60_000, 1), prose(59_000, 1), *[" ".join(original)] * 20]
    texts += [edited(original, 1 + seed % 6, seed) for seed in range(120)]
    texts += [" ".join(words(400, 2)[5 * step : 5 * step + 100]) for step in range(40)]
    ids = random.Random(0).sample(range(10, 10**12), len(texts))
    duplicate_id_rows = [
        (1, prose(30, 3)),
        (1, prose(30, 3)),
        (2, prose(30, 4)),
        (2, prose(30, 3)),
        (3, prose(30, 4)),
    ]
    return [*zip(ids, texts, strict=True), *duplicate_id_rows, (None, prose(30, 3))]


@pytest.mark.parametrize("tile_rows", [256, 6])
def test_edge_cases_match_brute_force(spark, tile_rows):
    documents = make_documents(
        spark, edge_case_rows(), clashing=["kept", "leader", "tile", "component_id"]
    )
    groups = near_duplicate_groups(documents, SimilarityTest(0.85, 3), tile_rows)
    assert sorted_rows(groups.collect()) == brute_force(edge_case_rows(), 3, 85)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], edge_case_rows()])
def test_defaults_to_5_word_shingles_and_80_percent_jaccard(spark, rows):
    assert sorted_rows(
        near_duplicate_groups(make_documents(spark, rows)).collect()
    ) == brute_force(rows, 5, 80)


def test_groups_match_brute_force_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr("fitloom.operators.frames.joins.BROADCAST_BYTES", -1)
    rows = edge_case_rows()[30:70] + edge_case_rows()[-6:]
    groups = near_duplicate_groups(
        make_documents(spark, rows), SimilarityTest(0.85, 3), tile_rows=6
    )
    assert sorted_rows(groups.collect()) == brute_force(rows, 3, 85)


def test_hash_collisions_do_not_create_false_duplicates(spark):
    word_a = 'z}"7^j}s!<v8,@:\\'
    word_b = 'y[">`r~j"^v1*89e'
    assert len(set(hash_strings(pa.array([word_a, word_b])))) == 1
    rows = list(
        enumerate(
            [
                word_a,
                word_b,
                f"{word_a} a b",
                f"{word_b} a b",
                f"{word_a} a b {word_b} a b",
                word_a.upper(),
            ]
        )
    )
    groups = near_duplicate_groups(
        make_documents(spark, rows), SimilarityTest(0.85, 3)
    ).collect()
    assert sorted_rows(groups) == brute_force(rows, 3, 85)
    assert sum(row.kept for row in groups) == 5


def test_long_shingles_get_collision_free_ids():
    texts = [prose(3_000, 5), edited(words(3_000, 5), 40, 0), "ka " * 50]
    shingle_sets = ShingleSets.of(pa.array(texts), 13)
    expected = [shingles(text, 13) for text in texts]
    assert [len(shingle_sets[row]) for row in range(3)] == list(map(len, expected))
    assert len(np.intersect1d(shingle_sets[0], shingle_sets[1])) == len(
        expected[0] & expected[1]
    )


def test_job_matches_brute_force(spark, data_dir):
    rows = read_pandas(data_dir, "documents")[["doc_id", "text"]].values.tolist()
    assert sorted_rows(
        near_duplicate_components(spark, data_dir).collect()
    ) == brute_force(rows, 3, 85)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    assert posterior_above(24, 32, 0.8) == pytest.approx(
        density[grid > 0.8].sum() / density.sum(), rel=1e-6
    )


@pytest.mark.parametrize(
    ("shared", "least_kept", "most_kept"), [(80, 0.95, 1.0), (50, 0.0, 0.0)]
)
def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs(
    shared, least_kept, most_kept
):
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(1_000)
        for size in (100, shared)
    ]
    similarity = SimilarityTest(0.8, 1, miss_probability=0.1)
    left = np.arange(0, len(texts), 2)
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    assert (
        least_kept
        <= len(similarity.prune(similarity.evidence(shingle_sets), left, left + 1)[0])
        / len(left)
        <= most_kept
    )
    keys = similarity.band_keys(shingle_sets)
    assert (keys[left] == keys[left + 1]).mean() == pytest.approx(
        (shared / 100) ** similarity.band_rows, abs=0.006
    )


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *[(999, leaf) for leaf in range(200, 260)],
        (5_000, 5_000),
        (999, 200),
    ]
    edges_df = local_table(
        spark, [*edges, (None, 3), (4_000, None)], "a bigint, b bigint"
    )
    expected = [
        (node, component_id)
        for node, component_id in reference_components(edges).items()
        if node != component_id
    ]
    assert sorted_rows(connected_components(edges_df).collect()) == sorted_rows(
        expected
    )
