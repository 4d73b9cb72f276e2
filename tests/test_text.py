"""Tests for text operators on small corpora. All sentences here are synthetic."""

import itertools
import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.operators.linalg.sparse import gram_times
from fitloom.operators.text import grammar, vectors
from fitloom.operators.text.sentiment import score_sentiment
from fitloom.operators.text.similarity import (
    cosine_pairs,
    assign_tiles,
    build_prefix_postings,
)
from fitloom.runtime import local_table
from tests.support import frame, write_table

# word:class:lemma, where the lemma defaults to the word.
WORDS = """heron:n pond:n potter:n kiln:n kilns:n:kiln glaze:n loom:n work:v waits:v:wait fire:v fired:v:fire
    visited:v:visit grey:a old:a hot:a hottest:a:hot quietly:r"""


@pytest.fixture(scope="module")
def dictionary(spark):
    entries = [
        (parts[0], parts[1], parts[-1] if len(parts) == 3 else parts[0])
        for parts in (entry.split(":") for entry in WORDS.split())
    ]
    return local_table(spark, entries, "word string, word_class string, lemma string")


def texts(spark, *documents):
    return local_table(spark, enumerate(documents), "id bigint, text string")


def make_bags_of_words(spark, matrix):
    documents = [
        " ".join(f"t{j:03d} " * count for j, count in enumerate(row)) for row in matrix
    ]
    return texts(spark, *documents).select(
        "id", text.bag(text.terms("text")).alias("bag")
    )


def test_negation_applies_once_within_three_word_window(spark):
    valences = local_table(
        spark, [("good", 2.0), ("odd", math.nan)], "word string, valence double"
    )
    reviews = texts(
        spark, "Not. a, b GOOD", "not a b c good", "no never good", "odd", "?!", None
    )
    actual = frame(score_sentiment(reviews, ["id"], "text", valences), "id")
    valence_sums = np.array([-1.48, 2, -1.48, 0, 0, 0])
    assert_allclose(actual.polarity_score, valence_sums / np.sqrt(valence_sums**2 + 15))
    assert_allclose(actual.neutral_score, [3 / 5.48, 4 / 7, 2 / 4.48, 1, 0, 0])


def test_pos_tags_and_entities(spark, dictionary):
    tagged_df = grammar.tag_tokens(
        texts(
            spark,
            "We visited Mira Tolk in Ashby. The work was fired in 2 hottest kilns!",
            None,
        ),
        "id",
        "text",
        dictionary,
    )
    actual = frame(grammar.with_entities(tagged_df, "id"), "sentence_no", "token_no")
    assert (
        " ".join(actual.tag) == "PRP VBD NNP NNP IN NNP . DT NN VBD VBN IN CD JJS NNS ."
    )
    assert actual.entity.dropna().tolist() == ["Mira Tolk", "Ashby"]
    assert actual.entity_no.dropna().tolist() == [0, 0, 1]


def test_extract_triples(spark, dictionary):
    expected = {
        "The old grey heron quietly waits by the pond.": (
            "heron",
            "waits",
            "pond",
            False,
        ),
        "The potter did not fire the hot kiln": ("potter", "fire", "kiln", True),
        "In the kiln, the glaze of the potter is hot and the loom is old.": (
            "glaze",
            "is",
            "hot",
            False,
        ),
        "The kiln isn't hot.": ("kiln", "is", "hot", True),
        "We can’t fire the potter's kiln": ("We", "fire", "kiln", True),
        "It's old.": ("It", "'s", "old", False),
        "They work.": ("They", "work", None, False),
        "Hot!": (None, None, None, False),
    }
    actual = sorted(
        grammar.extract_triples(
            grammar.tag_tokens(texts(spark, *expected), "id", "text", dictionary), "id"
        ).collect()
    )
    assert [row[2:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_cosine_pairs_matches_exhaustive_search(spark, threshold):
    rng = np.random.default_rng(0)
    base_counts = rng.poisson(rng.choice([0.3, 2, 40], (25, 1)) / np.arange(1, 401))
    matrix = base_counts[rng.integers(0, 25, 120)] + (
        rng.random((120, 400)) < rng.choice([0, 0.01, 0.05], (120, 1))
    )
    matrix[:3] = 0
    matrix[:3, -2:] = [[3, 4], [0, 1], [6, 8]]
    unit_vectors = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    cosines = unit_vectors @ unit_vectors.T
    expected = [
        (*pair, cosines[pair])
        for pair in itertools.combinations(range(120), 2)
        if cosines[pair].round(9) >= threshold
    ]
    assert_allclose(
        frame(
            cosine_pairs(make_bags_of_words(spark, matrix), threshold, tile_rows=8),
            "id_a",
            "id_b",
        ),
        expected,
    )


def make_skewed_corpus(num_docs):
    """Build term counts skewed on prefix term 0, with longer documents making the many second terms more frequent."""
    num_second_terms = num_docs // 4
    matrix = np.zeros((2 * num_docs + 1, 2 + num_second_terms + num_docs), int)
    (
        matrix[:num_docs, 0],
        matrix[np.arange(num_docs), 1 + np.arange(num_docs) % num_second_terms],
    ) = (5, 7 + np.arange(num_docs) // num_second_terms)
    matrix[:2, 0] = 90
    (
        matrix[num_docs:, 1 : 1 + num_second_terms],
        matrix[num_docs:, 1 + num_second_terms :],
    ) = 1, 50 * np.eye(num_docs + 1)
    return matrix


def test_skewed_term_keeps_shuffle_linear_without_dropping_pairs(spark):
    small_count, large_count = (
        assign_tiles(
            build_prefix_postings(
                make_bags_of_words(spark, make_skewed_corpus(n)), 0.8, 8
            ),
            0.8,
            8,
        ).count()
        for n in (60, 240)
    )
    assert large_count <= 4.2 * small_count
    unit_vectors = make_skewed_corpus(60) / np.linalg.norm(
        make_skewed_corpus(60), axis=1, keepdims=True
    )
    actual = frame(
        cosine_pairs(
            make_bags_of_words(spark, make_skewed_corpus(60)), 0.8, tile_rows=8
        ),
        "id_a",
        "id_b",
    )
    assert (
        actual[["id_a", "id_b"]].values.tolist()
        == np.argwhere(np.triu(unit_vectors @ unit_vectors.T, 1) >= 0.8).tolist()
    )


def to_dense(weights):
    return np.vstack(frame(weights.to_rows(), "column").factors)


def test_vector_queries_skip_invalid_vectors(spark):
    rows = [
        ("a", [1, 0]),
        ("b", [0, 2]),
        ("c", [3, 1]),
        ("d", [-1, 0]),
        ("e", [0, -1]),
        ("zero", [0, 0]),
        ("short", [1]),
        ("hole", [1, None]),
    ]
    normalized_df = vectors.unit_vectors(
        local_table(spark, rows, "word string, vector array<float>"), 2
    )
    analogies = [
        vectors.Analogy(("a", "b"), answers=1),
        vectors.Analogy(("a",), ("zero",)),
        vectors.Analogy(("a", "d")),
    ]
    assert vectors.answer_analogies(normalized_df, analogies).collect() == [
        ("a+b", 1, "c", pytest.approx(4 / math.sqrt(20)))
    ]

    groups_df = texts(
        spark, "a c b a zero", "a b short hole", "a b d e", None
    ).withColumn("words", F.split("text", " "))
    assert [
        row[:3]
        for row in vectors.find_odd_one_out(
            groups_df, "id", "words", normalized_df
        ).collect()
    ] == [(0, 3, "b")]
