"""LDA and NMF topic models. Both return a weight per term and topic, for use with `TermMatrix.heaviest_terms`."""

from __future__ import annotations

from functools import partial

import numpy as np

from fitloom.operators.linalg.blocks import Block
from fitloom.operators.linalg.factors import Factors, leading_axes
from fitloom.operators.linalg.hashing import uniform_rows
from fitloom.operators.linalg.sparse import (
    to_sparse_blocks,
    sparse_matmul,
    sparse_transpose_matmul,
)
from fitloom.operators.text.vocabulary import TermMatrix


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log gamma function using six recurrence steps and its asymptotic series."""
    shifted = values + 6
    inv_square = 1 / shifted**2
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - sum(1 / (values + step) for step in range(6))


def infer_topic_mixtures(
    likelihoods: np.ndarray, block: Block, steps: int = 30, tolerance: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each document's Dirichlet weight and each entry's expected count per topic from the entry likelihoods."""
    starts = block["offsets"][:-1]
    lengths = np.diff(block["offsets"])
    prior = 1 / len(likelihoods)
    mixtures = np.ones((len(likelihoods), len(starts)))
    for _ in range(steps):
        expected_counts = (
            np.exp(digamma(mixtures)).repeat(lengths, axis=1) * likelihoods
        )
        expected_counts *= block["values"] / expected_counts.sum(axis=0)
        previous = mixtures
        mixtures = prior + np.add.reduceat(expected_counts, starts, axis=1)
        if np.abs(mixtures - previous).max() < tolerance:
            break
    return mixtures, expected_counts


def _expected_topic_counts(
    totals: np.ndarray, block: Block, terms: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run the E-step: infer each document's topic mixture and return the expected count per term and topic."""
    likelihoods = np.exp(digamma(terms[:, : len(totals)]) - digamma(totals))
    _, expected_counts = infer_topic_mixtures(
        likelihoods.T.take(block["columns"], axis=1), block
    )
    return (
        np.transpose(
            [
                np.bincount(block["columns"], counts, len(terms))
                for counts in expected_counts
            ]
        ),
        0.0,
    )


def fit_lda(
    matrix: TermMatrix,
    topics: int,
    tolerance: float = 1e-3,
    max_passes: int = 100,
    seed: int = 0,
) -> Factors:
    """Fit latent Dirichlet allocation (Blei et al., 2003) to term counts and return term probabilities per topic.

    Both priors are 1 / topics. Each pass of variational inference reads all documents. Training stops when the fraction
    of words reassigned to another topic falls below `tolerance`.
    """

    def init_weights(term_ids: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [1 + uniform_rows(term_ids, topics, seed) / 4, np.zeros(len(term_ids))]
        )

    def update_weights(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = counts + 1 / topics
        return np.column_stack(
            [weights, np.abs(weights - rows[:, :-1]).sum(axis=1) / 2]
        )

    with to_sparse_blocks(matrix.rows, min_rows=250) as blocks:
        # Each term's row holds its weight per topic, followed by the number of occurrences reassigned in the last pass.
        terms = Factors.start(
            blocks, matrix.width, topics + 1, init_weights, max_passes
        )
        totals = terms.total(partial(np.sum, axis=0))[:-1]
        for _ in range(max_passes if matrix.width else 0):
            previous, (terms, _) = terms, terms.sweep(
                partial(_expected_topic_counts, totals), update_weights
            )
            previous.discard()
            totals, (reassigned,) = np.split(
                terms.total(partial(np.sum, axis=0)), [topics]
            )
            if reassigned < tolerance * totals.sum():
                break
    return terms.map(lambda rows: (rows[:, :-1] / totals).round(12))


def _descend(
    factor: np.ndarray, linear_term: np.ndarray, curvature: np.ndarray, sweeps: int = 12
) -> np.ndarray:
    """Minimise x' curvature x / 2 - linear_term x subject to x >= 0 by coordinate descent on each row x of `factor`."""
    for _ in range(sweeps):
        for topic, hessian_row in enumerate(curvature):
            factor[:, topic] = np.maximum(
                factor[:, topic]
                + (linear_term[:, topic] - factor @ hessian_row) / hessian_row[topic],
                0,
            )
    return factor


def _fit_documents(
    curvature: np.ndarray, l1: float, block: Block, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the block's document weights W; return only X'W, and W'W stacked on top of W's column sums."""
    linear_term = sparse_matmul(block, terms) - l1
    documents = _descend(np.zeros_like(linear_term), linear_term, curvature)
    return sparse_transpose_matmul(block, documents, len(terms)), np.vstack(
        [documents.T @ documents, documents.sum(axis=0)]
    )


def _fit_terms(curvature: np.ndarray, l1: float, swept: np.ndarray) -> np.ndarray:
    """Solve for the term weights and return each term's previous weights followed by its updated ones."""
    terms, linear_term = np.hsplit(swept, 2)
    return np.hstack([terms, _descend(terms.copy(), linear_term - l1, curvature)])


def fit_nmf(
    matrix: TermMatrix,
    topics: int,
    l1: float,
    l2: float,
    tolerance: float = 1e-4,
    max_passes: int = 200,
) -> Factors:
    """Factor X into non-negative W and H, minimising |X - WH|^2 / 2 + l1 * (their sum) + l2 / 2 * (sum of squares).

    Document weights are recomputed in each pass and never stored. H is initialised from the positive or negative part
    of each leading singular vector, whichever has the larger norm (Boutsidis and Gallopoulos, 2008).
    """
    ridge = l2 * np.eye(topics)
    with to_sparse_blocks(matrix.rows, min_rows=500) as blocks:
        singular_values, axes = leading_axes(
            blocks, matrix.width, topics, tolerance=1e-3
        )
        signs = np.where(
            axes.total(lambda rows: (rows * np.abs(rows)).sum(axis=0)) < 0, -1, 1
        )
        init_scaling = (signs * np.sqrt(singular_values))[:, None] * np.eye(
            len(signs), topics
        )
        terms = axes.map(lambda rows: np.maximum(rows @ init_scaling, 0))
        for _ in range(max_passes if matrix.width else 0):
            term_stats, w_stats = terms.sweep(
                partial(
                    _fit_documents, terms.total(lambda rows: rows.T @ rows) + ridge, l1
                )
            )
            old_and_new = term_stats.map(partial(_fit_terms, w_stats[:-1] + ridge, l1))
            gram, h_sum = old_and_new.total(
                lambda rows: (rows.T @ rows, rows[:, topics:].sum(axis=0))
            )
            h_squares = np.diag(gram)[topics:]
            scale = _balancing_scale(
                l1 * w_stats[-1], l2 * np.diag(w_stats), l1 * h_sum, l2 * h_squares
            )
            terms = old_and_new.map(lambda rows, scale=scale: rows[:, topics:] * scale)
            difference = np.vstack([-np.eye(topics), np.diag(scale)])
            if np.trace(difference.T @ gram @ difference) <= tolerance**2 * (
                h_squares @ scale**2
            ):
                break
    return terms


def _balancing_scale(
    w_sum: np.ndarray, w_squares: np.ndarray, h_sum: np.ndarray, h_squares: np.ndarray
) -> np.ndarray:
    """Return the per-topic scale that minimises the penalties when W is divided and H is multiplied by it.

    Rescaling leaves WH unchanged, so alternating updates alone would converge to this balance very slowly.
    """
    scale = np.ones(len(w_sum))
    for _ in range(30):
        w_penalty = w_sum / scale + w_squares / scale**2
        h_penalty = h_sum * scale + h_squares * scale**2
        scale *= ((w_penalty + 1e-12) / (h_penalty + 1e-12)) ** 0.25
    return scale
