"""Skip-gram word vectors with negative sampling (Mikolov et al., 2013), for a vocabulary of any size.

Each word has an input embedding and a context embedding. In each pass, every block of sentences trains local copies of
the embeddings it uses, and the updates from all blocks are merged per word.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.ordering import with_row_index
from fitloom.operators.linalg.blocks import Block
from fitloom.operators.linalg.factors import Factors
from fitloom.operators.linalg.hashing import uniform_rows
from fitloom.operators.linalg.sparse import entry_row_indices, to_sparse_blocks
from fitloom.operators.neural.layers import logistic
from fitloom.operators.text.counts import term_counts
from fitloom.runtime import materialize

NEGATIVE_SAMPLES = 5
SUBSAMPLING_THRESHOLD = 1e-3
"""Words above this relative corpus frequency are down-weighted by sqrt(threshold / frequency)."""

# This bias balances the positive and negative gradients for unrelated words, so the vectors need not all drift in one
# direction to compensate.
_BIAS = math.log(NEGATIVE_SAMPLES)
_BATCH_WORDS = 256
_SHARED_NEGATIVES = 64


def train_word_vectors(
    sentences: DataFrame,
    size: int,
    window: int,
    passes: int = 5,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Train skip-gram vectors on rows of (id, words) and return (word, word_count, vector) for every word."""
    sentences = materialize(
        sentences.select(F.xxhash64("id").alias("id"), "words").dropna()
    )
    vocabulary = materialize(
        with_row_index(term_counts(sentences, [], "words"), ["term"], name="column")
    )
    vocab_size, total_tokens = vocabulary.agg(F.count("*"), F.sum("term_count")).first()

    words = sentences.select("id", F.posexplode("words").alias("place", "term"))
    weight = F.least(
        F.lit(1.0),
        F.sqrt(SUBSAMPLING_THRESHOLD * (total_tokens or 0) / F.col("term_count")),
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("place", "column", weight.alias("weight")))
    )
    by_sentence = lookup_join(
        words, vocabulary, ["term"], "inner", frequency="term_count"
    ).groupBy("id")
    encoded = materialize(
        by_sentence.agg(
            ordered["column"].alias("columns"), ordered["weight"].alias("values")
        )
    )

    def init_vectors(word_ids: np.ndarray) -> np.ndarray:
        return (uniform_rows(word_ids, 2 * size, seed) / np.sqrt(size)).astype(
            np.float32
        )

    with to_sparse_blocks(encoded, min_rows=10_000) as blocks:
        vectors = Factors.start(blocks, vocab_size, 2 * size, init_vectors)
        for epoch in range(passes if vocab_size else 0):
            train = partial(
                _train_on_block, window, rate * (1 - epoch / passes), (seed, epoch)
            )
            previous, (vectors, _) = vectors, vectors.sweep(train, _merge_changes)
            previous.discard()
        trained = vectors.map(lambda rows: rows[:, :size]).to_rows()
    result = vocabulary.join(trained, "column").select(
        "term", "term_count", F.col("factors").cast("array<float>")
    )
    return result.toDF("word", "word_count", "vector")


def _merge_changes(before: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Merge block updates: sum small ones as if applied sequentially, and average those that each saturate a word."""
    deltas, saturation = sums[:, :-1], sums[:, -1:]
    return before + deltas / np.maximum(saturation, 1)


def _train_on_block(
    window: int, rate: float, seed: tuple[int, int], block: Block, before: np.ndarray
) -> tuple[np.ndarray, float]:
    """Train on one block and return the deltas of each word's two embeddings, followed by its saturation.

    Saturation estimates, from 0 to 1, how close this block alone has brought the word to convergence.
    """
    words = block["columns"]
    weights = block["values"].astype(np.float32)
    sentences = entry_row_indices(block)
    input_emb, context_emb = (half.copy() for half in np.hsplit(before, 2))
    rng = np.random.default_rng([*seed, abs(int(block["id"][0]))])
    noise_cdf = np.cumsum(np.bincount(words) ** 0.75)
    for start in rng.permutation(np.arange(0, len(words), _BATCH_WORDS)):
        batch, weight, sentence = (
            values[start : start + _BATCH_WORDS]
            for values in (words, weights, sentences)
        )
        neg_ids = np.searchsorted(
            noise_cdf, noise_cdf[-1] * rng.random(_SHARED_NEGATIVES)
        )
        centres = input_emb[batch]
        contexts = context_emb[batch]
        negatives = context_emb[neg_ids]
        centre_grad = np.zeros_like(centres)
        context_grad = np.zeros_like(contexts)
        pair_counts = np.zeros_like(weight)
        for offset in range(1, window + 1):
            left = slice(None, -offset)
            right = slice(offset, None)
            pair_weight = (
                (sentence[left] == sentence[right])
                * weight[left]
                * weight[right]
                * (1 - (offset - 1) / window)
            )
            for centre, context in ((left, right), (right, left)):
                pos_error = (
                    pair_weight
                    * logistic(
                        _BIAS
                        - np.einsum("ij,ij->i", centres[centre], contexts[context])
                    )
                )[:, None]
                centre_grad[centre] += pos_error * contexts[context]
                context_grad[context] += pos_error * centres[centre]
                pair_counts[centre] += pair_weight
        neg_error = (
            logistic(centres @ negatives.T - _BIAS)
            * pair_counts[:, None]
            * (NEGATIVE_SAMPLES / _SHARED_NEGATIVES)
        )
        _add_to_rows(input_emb, batch, rate * (centre_grad - neg_error @ negatives))
        _add_to_rows(
            context_emb,
            np.append(batch, neg_ids),
            rate * np.vstack([context_grad, -neg_error.T @ centres]),
        )
    saturation = 1 - np.exp(-rate * np.bincount(words, weights))
    return (
        np.column_stack(
            [np.hstack([input_emb, context_emb]) - before, saturation]
        ).astype(np.float32),
        0.0,
    )


def _add_to_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    flat_indices = row_indices[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.ravel(), flat_indices.ravel(), updates.ravel())
