"""Tests for topic, clustering, word vector and RNN jobs. Most use the larger sample to have enough training data."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from fitloom.plans import words
from fitloom.plans.catalog import sql_equivalents
from tests.support import frame, run_sql

TERM_COUNTS = r"""
    SELECT message_id, split_part(board, '.', 1) AS family, term, count(*) AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(lower(raw_text), '[\p{L}\p{N}_]{2,}')) AS term FROM forum_messages)
    WHERE term NOT IN (SELECT word FROM lexicon WHERE is_stop)
    GROUP BY ALL
"""


def tfidf(data_dir):
    counts = (
        run_sql(data_dir, TERM_COUNTS)
        .to_pandas()
        .pivot(index="message_id", columns="term", values="term_count")
        .fillna(0)
    )
    weights = counts * (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum())))
    return weights.div(np.linalg.norm(weights, axis=1), axis=0)


def test_word_vectors_are_more_similar_for_words_sharing_a_lemma(spark, large_dir):
    embeddings = frame(words.word_vector_training(spark, large_dir), "word")
    words_sql = r"SELECT unnest(regexp_extract_all(lower(raw_text), '[\p{L}\p{N}_]+')) AS word FROM forum_messages"
    assert (
        dict(zip(embeddings.word, embeddings.word_count, strict=True))
        == run_sql(large_dir, words_sql).to_pandas().word.value_counts().to_dict()
    )
    assert (
        np.isfinite(np.vstack(embeddings.vector)).all()
        and np.vstack(embeddings.vector).any(axis=1).all()
    )

    frequent_words = embeddings[
        (embeddings.word_count >= 20) & embeddings.lemma.notna()
    ]
    centred = np.vstack(frequent_words.vector) - np.vstack(frequent_words.vector).mean(
        axis=0
    )
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    lemma_ids = pd.factorize(frequent_words.lemma)[0]
    off_diagonal = ~np.eye(len(frequent_words), dtype=bool)
    assert (
        cosines[off_diagonal & (lemma_ids[:, None] == lemma_ids)].mean()
        - cosines[off_diagonal].mean()
        >= 0.1
    )
