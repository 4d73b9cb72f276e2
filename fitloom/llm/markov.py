"""The forward-backward algorithm for a hidden Markov model, vectorized across many symbol sequences.

A very long sequence would become a straggler, so it is split into segments that are batched as well. The result is
still exact: each segment is summarized by a small transfer matrix, and products of these matrices give the forward and
backward probabilities at every segment boundary.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fitloom.llm.runs import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
    slices_by_weight,
)

SYMBOLS_PER_BATCH = 1 << 20
MAX_UNSPLIT_LENGTH = 8_192

Counts = tuple[np.ndarray, np.ndarray, np.ndarray, float]
"""Expected start, transition and emission counts, and the log10 likelihood. All are additive across corpora."""


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences sorted by descending length and packed in time-major order.

    `members` holds the sorted sequence indices, and `lasts` the packed position of each sequence's last symbol.
    """

    members: np.ndarray
    lasts: np.ndarray
    rows: np.ndarray
    symbols: np.ndarray
    steps: list[tuple[int, int]]

    @classmethod
    def batches(
        cls, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_PackedSequences]:
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)
        for batch_slice in slices_by_weight(lengths[order], SYMBOLS_PER_BATCH):
            seq_ids = order[batch_slice]
            step_sizes = len(seq_ids) - np.cumsum(np.bincount(lengths[seq_ids]))[:-1]
            rows = seq_ids[concat_ranges(0, step_sizes)]
            step_offsets = lengths_to_offsets(step_sizes)
            last_indices = step_offsets[lengths[seq_ids] - 1] + np.arange(len(seq_ids))
            packed_symbols = symbols[
                starts[rows] + lengths_to_run_ids(step_sizes)
            ].astype(np.int64)
            yield cls(
                seq_ids,
                last_indices,
                rows,
                packed_symbols,
                list(itertools.pairwise(step_offsets.tolist())),
            )


@dataclass(frozen=True)
class _SequenceSegments:
    """Each segment's sequence index, length, initial state distribution, and scaled suffix likelihood by next state."""

    owners: np.ndarray
    lengths: np.ndarray
    entries: np.ndarray
    exits: np.ndarray


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with strictly positive `start`, `transitions[from, to]` and `emissions[symbol, state]` probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def in_single_precision(self) -> HiddenMarkov:
        """Return a float32 copy for speed. Every step is rescaled, so errors do not accumulate along a sequence."""
        return HiddenMarkov(
            *(param.astype(np.float32) for param in vars(self).values())
        )

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        split_threshold: int = MAX_UNSPLIT_LENGTH,
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each non-empty sequence, marginalized over all state paths."""
        totals = np.zeros(len(lengths))
        segments = self._cut(symbols, lengths, split_threshold)
        for batch in _PackedSequences.batches(symbols, segments.lengths):
            scales = self._forward(batch, segments.entries)[1]
            totals += np.bincount(
                segments.owners[batch.rows], np.log10(scales), len(lengths)
            )
        return totals

    def expected_counts(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        split_threshold: int = MAX_UNSPLIT_LENGTH,
    ) -> Counts:
        """Run the Baum-Welch E-step on complete, non-empty sequences."""
        start_counts, transition_sums, emission_counts = (
            np.zeros(param.shape, order="F") for param in vars(self).values()
        )
        log_likelihood = 0.0
        transitions_t = np.ascontiguousarray(self.transitions.T)
        segments = self._cut(symbols, lengths, split_threshold)
        is_first = mark_run_starts(segments.owners)
        for batch in _PackedSequences.batches(symbols, segments.lengths):
            posteriors, scales = self._forward(batch, segments.entries)
            has_next = ~np.roll(is_first, -1)[batch.members]
            last_indices = batch.lasts[has_next]
            exit_probs = segments.exits[batch.members[has_next]]
            ratios = exit_probs / (
                posteriors[last_indices].dot(self.transitions) * exit_probs
            ).sum(axis=1, keepdims=True)
            transition_sums += posteriors[last_indices].T.dot(ratios)
            posteriors[last_indices] *= ratios.dot(transitions_t)
            # The backward pass turns filtered posteriors (given the prefix) into smoothed ones (given all symbols).
            for (start, end), (previous_start, _) in itertools.pairwise(
                reversed(batch.steps)
            ):
                previous = posteriors[previous_start : previous_start + end - start]
                ratios = posteriors[start:end] / previous.dot(self.transitions)
                transition_sums += previous.T.dot(ratios)
                previous *= ratios.dot(transitions_t)
            start_counts += posteriors[: len(batch.members)][
                is_first[batch.members]
            ].sum(axis=0)
            for state_counts, state_posteriors in zip(
                emission_counts.T, posteriors.T, strict=True
            ):
                state_counts += np.bincount(
                    batch.symbols, state_posteriors, len(emission_counts)
                )
            log_likelihood += np.log10(scales).sum()
        return (
            start_counts,
            transition_sums * self.transitions,
            emission_counts,
            log_likelihood,
        )

    def _forward(
        self, batch: _PackedSequences, entry_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass, returning each symbol's filtered state posterior and conditional probability."""
        posteriors = self.emissions.take(batch.symbols, axis=0)
        scales = np.empty(len(batch.symbols))
        predicted = entry_probs[batch.members]
        ones = np.ones_like(self.transitions)
        for start, end in batch.steps:
            current = posteriors[start:end]
            current *= predicted[: end - start]
            current /= (sums := current.dot(ones))
            scales[start:end], predicted = sums[:, 0], current.dot(self.transitions)
        return posteriors, scales

    def _cut(
        self, symbols: np.ndarray, lengths: np.ndarray, split_threshold: int
    ) -> _SequenceSegments:
        """Split each sequence longer than `split_threshold` into about sqrt(length) segments."""
        counts = np.where(
            lengths > split_threshold, np.ceil(np.sqrt(lengths)), 1
        ).astype(np.int64)
        seq_ids = lengths_to_run_ids(counts)
        sizes = (lengths[seq_ids] + concat_ranges(0, counts)) // counts[seq_ids]
        is_split = counts[seq_ids] > 1
        entry_probs = np.tile(self.start, (len(seq_ids), 1))
        exit_probs = np.ones_like(entry_probs)
        matrices = self._transfers(
            symbols[np.repeat(counts > 1, lengths)], sizes[is_split]
        )
        transfers = dict(zip(np.flatnonzero(is_split), matrices, strict=True))
        later_segments = np.flatnonzero(~mark_run_starts(seq_ids))
        for segment in later_segments:
            entry_probs[segment] = (
                forward := entry_probs[segment - 1] @ transfers[segment - 1]
            ) / forward.sum()
        for segment in later_segments[::-1]:
            exit_probs[segment - 1] = (
                backward := transfers[segment] @ exit_probs[segment]
            ) / backward.sum()
        return _SequenceSegments(seq_ids, sizes, entry_probs, exit_probs)

    def _transfers(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's transfer matrix, proportional to P(symbols, next state | first state)."""
        states = len(self.start)
        transfers = np.zeros((len(lengths), states, states))
        for batch in _PackedSequences.batches(symbols, lengths):
            products = np.tile(
                np.eye(states, dtype=self.start.dtype), (len(batch.members), 1, 1)
            )
            for start, end in batch.steps:
                current = (
                    products[: end - start]
                    * self.emissions.take(batch.symbols[start:end], axis=0)[:, None]
                )
                current /= current.sum(axis=(1, 2), keepdims=True)
                products[: end - start] = (
                    current.reshape(-1, states)
                    .dot(self.transitions)
                    .reshape(current.shape)
                )
            transfers[batch.members] = products
        return transfers
