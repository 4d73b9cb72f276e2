"""Structured perceptron training and decoding for one block of token sequences (Collins 2002).

Every token has the same number of *attributes* (features), such as its spelling and suffix. An attribute has a weight
for each tag of the token itself and of each neighbour within `CONTEXT_RADIUS` positions. `transitions` holds a weight
for each previous tag (row) and next tag (column), with a final row for the start of a sentence. Decoding selects the
highest-scoring tag sequence.

In a block, `columns` holds the flattened attributes of all tokens, and `sentences` holds the sentences' token offsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fitloom.operators.linalg.blocks import Block

CONTEXT_RADIUS = 2
WINDOW = 2 * CONTEXT_RADIUS + 1
UNKNOWN = -1

_SENTENCES_PER_BATCH = 128


class _SentenceBatch(NamedTuple):
    """Consecutive sentences: their token slice in the block, per-token attributes and sentence indices, and lengths."""

    tokens: slice
    attributes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def _iter_sentence_batches(block: Block, batch_size: int) -> Iterator[_SentenceBatch]:
    attributes = block["columns"].reshape(block["sentences"][-1], -1)
    for start in range(0, len(block["sentences"]) - 1, batch_size):
        offsets = block["sentences"][start : start + batch_size + 1]
        tokens = slice(offsets[0], offsets[-1])
        lengths = np.diff(offsets)
        yield _SentenceBatch(
            tokens, attributes[tokens], np.arange(len(lengths)).repeat(lengths), lengths
        )


def _emission_scores(batch: _SentenceBatch, weights: np.ndarray) -> np.ndarray:
    """Score each tag for each token by summing the attribute weights in its context window."""
    contributions = weights.take(batch.attributes[:, 0], axis=0)
    for attribute_ids in batch.attributes.T[1:]:
        contributions += weights.take(attribute_ids, axis=0)
    contributions = contributions.reshape(len(batch.owners), WINDOW, -1)
    scores = contributions[:, CONTEXT_RADIUS].astype(float)
    for distance in range(1, CONTEXT_RADIUS + 1):
        same_sentence = (batch.owners[distance:] == batch.owners[:-distance])[:, None]
        scores[distance:] += (
            contributions[:-distance, CONTEXT_RADIUS + distance] * same_sentence
        )
        scores[:-distance] += (
            contributions[distance:, CONTEXT_RADIUS - distance] * same_sentence
        )
    return scores


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Find the highest-scoring tag sequences, vectorised across non-empty sentences of the given lengths.

    Tokens are ordered by their position in the sentence so that each step operates on a slice. The forward pass stores
    only the best scores, and backtracking recomputes the predecessor of the selected tag only.
    """
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.cumsum(num_active) - num_active
    positions = np.arange(len(num_active)).repeat(num_active)
    order = starts[np.arange(len(positions)) - offsets[positions]] + positions
    steps = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for (prev_start, start), count in zip(
            itertools.pairwise(offsets.tolist()), num_active[1:].tolist(), strict=True
        )
    ]
    trellis = scores.take(order, axis=0)
    outgoing = transitions[:-1, None]
    incoming = transitions[:-1].T.copy()
    trellis[: len(lengths)] += transitions[-1]
    by_tag = trellis.T[:, :, None]
    for previous, current in steps:
        trellis[current] += np.maximum.reduce(
            np.add(by_tag[:, previous], outgoing, order="C")
        )
    best_tags = trellis.argmax(axis=1)
    tags = np.empty(len(order), np.intp)
    for previous, current in reversed(steps):
        best_tags[previous] = (
            trellis[previous] + incoming.take(best_tags[current], axis=0)
        ).argmax(axis=1)
    tags[order] = best_tags
    return tags


def decode(transitions: np.ndarray, block: Block, weights: np.ndarray) -> np.ndarray:
    """Return the predicted tag index for each token."""
    batches, weights = _iter_sentence_batches(
        block, _SENTENCES_PER_BATCH
    ), np.ascontiguousarray(weights)
    return np.concatenate(
        [
            viterbi(_emission_scores(batch, weights), batch.lengths, transitions)
            for batch in batches
        ]
    )


class _AveragedWeights:
    """Averaged perceptron weights. Scaling each update by the remaining steps avoids summing weights at every step."""

    def __init__(self, start: np.ndarray) -> None:
        self.current = start.copy()
        self.change, self.mean_change = np.zeros((2, *start.shape), start.dtype)

    def update(
        self,
        gold_indices: np.ndarray,
        predicted_indices: np.ndarray,
        remaining_fraction: float,
    ) -> None:
        """Add 1 at the gold flat indices and subtract 1 at the predicted ones, for the remaining fraction of steps."""
        for indices, sign in ((gold_indices, 1), (predicted_indices, -1)):
            for arr, delta in (
                (self.current, sign),
                (self.change, sign),
                (self.mean_change, sign * remaining_fraction),
            ):
                np.add.at(arr.reshape(-1), indices.ravel(), arr.dtype.type(delta))


def train_pass(
    block: Block,
    weights: np.ndarray,
    transitions: np.ndarray,
    margin: float,
    seed: int,
    batch_sentences: int = 8,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one training pass over a block. Where the `gold` tag is UNKNOWN, the prediction is treated as correct.

    Returns the final change, the mean change and ones, for both the weights and the transitions. Gold tags must
    outscore the alternatives by `margin` per token, so updates continue even after the training error reaches zero.
    """
    emission = _AveragedWeights(weights)
    transition = _AveragedWeights(transitions)
    tag_count = transitions.shape[1]
    batches = list(_iter_sentence_batches(block, batch_sentences))
    padding = np.full(CONTEXT_RADIUS, -1)
    for step, batch_no in enumerate(
        np.random.default_rng(seed).permutation(len(batches))
    ):
        batch = batches[batch_no]
        remaining_fraction = 1 - step / len(batches)
        gold = block["gold"][batch.tokens]
        augmented_scores = _emission_scores(batch, emission.current) - margin * (
            gold[:, None] == np.arange(tag_count)
        )
        predicted = viterbi(augmented_scores, batch.lengths, transition.current)
        gold = np.where(gold == UNKNOWN, predicted, gold)

        if (is_error := predicted != gold).any():
            errors, slots = np.divmod(np.flatnonzero(is_error.repeat(WINDOW)), WINDOW)
            context = errors + CONTEXT_RADIUS - slots
            mask = (
                np.concatenate([padding, batch.owners, padding])[
                    context + CONTEXT_RADIUS
                ]
                == batch.owners[errors]
            )
            offsets = (
                batch.attributes[context[mask]] * WINDOW + slots[mask, None]
            ) * tag_count
            emission.update(
                *(offsets + tags[errors[mask], None] for tags in (gold, predicted)),
                remaining_fraction,
            )
        paths = np.array([gold, predicted])
        previous = np.empty_like(paths)
        previous[:, 1:] = paths[:, :-1]
        previous[:, batch.lengths.cumsum() - batch.lengths] = tag_count
        transition.update(*(previous * tag_count + paths), remaining_fraction)
    per_attribute = np.hstack(
        [
            emission.change,
            emission.mean_change,
            np.ones((len(weights), 1), weights.dtype),
        ]
    )
    return per_attribute, np.array(
        [transition.change, transition.mean_change, np.ones(transitions.shape)]
    )
