"""Shingling, MinHash LSH, and sequential Bayesian pruning of candidate pairs (Satuluri and Parthasarathy 2012)."""

from __future__ import annotations

import bisect
import hashlib
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.runs import (
    mark_run_starts,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
    to_lists,
)
from fitloom.llm.texts import Strings, split_on_whitespace, hash_strings

MAX_BANDS = 48


@dataclass(frozen=True)
class ShingleSets:
    """Word shingle sets for a batch of texts.

    `numbers` holds each text's sorted, distinct shingle IDs, delimited by `offsets`. Within a batch, two shingles share
    an ID if and only if they have the same words. `hashes`, delimited by `hash_offsets`, are consistent across tasks
    but may collide, so they are only used to generate candidate pairs.
    """

    words: pa.ListArray
    numbers: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    hash_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Strings, shingle_words: int) -> ShingleSets:
        """Build shingles of `shingle_words` words. A shorter text has one shingle; a text without words has none."""
        words, word_counts = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        word_offsets = lengths_to_offsets(word_counts)
        word_ids = encoded.indices.to_numpy()
        word_hashes = hash_strings(encoded.dictionary)
        shingle_counts = np.where(
            word_counts > 1, np.maximum(word_counts - shingle_words, 1), 0
        )
        starts = concat_ranges(word_offsets[:-1], shingle_counts)
        text_ends = np.repeat(word_offsets[1:] - 1, shingle_counts)
        shingle_ids = np.zeros(len(starts), np.int64)
        hashes = np.zeros(len(starts), np.uint64)
        for step in range(shingle_words):
            if (int(shingle_ids.max(initial=0)) + 1) * len(word_hashes) >= 1 << 63:
                shingle_ids = (
                    pa.array(shingle_ids)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
            next_word_ids = word_ids[np.minimum(starts + step, text_ends)]
            shingle_ids = shingle_ids * len(word_hashes) + next_word_ids
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[next_word_ids]
        hash_offsets = lengths_to_offsets(shingle_counts)
        for start, end in itertools.pairwise(hash_offsets):
            shingle_ids[start:end].sort()
        is_first = mark_run_starts(shingle_ids, lengths_to_run_ids(shingle_counts))
        offsets = lengths_to_offsets(is_first)[hash_offsets]
        return cls(
            to_lists(words, word_counts),
            shingle_ids[is_first],
            offsets,
            splitmix64(hashes),
            hash_offsets,
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.numbers[self.offsets[row] : self.offsets[row + 1]]

    def digests(self) -> list[bytes]:
        """Return the SHA-256 of each text's words. Equal digests identify duplicates, even for adversarial input."""
        joined = pc.binary_join(self.words, " ").view(pa.binary())
        return [hashlib.sha256(words).digest() for words in joined.to_pylist()]

    def signatures(self, num_hashes: int, seed: int) -> np.ndarray:
        """Return each set's MinHash signature under `num_hashes` permutations, or zeros for an empty set."""
        values = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        non_empty = np.diff(self.offsets) > 0
        starts = self.hash_offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        factors = splitmix64(np.arange(num_hashes) + (seed << 32)).astype(
            np.uint32
        ) | np.uint32(1)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
        signatures = np.zeros((len(non_empty), num_hashes), np.uint32)
        signatures[non_empty] = np.transpose(minhashes)
        return signatures


class SimilarityTest:
    """A three-stage test of whether the Jaccard similarity of two shingle sets is at least `threshold`.

    A pair becomes a candidate when it matches on a full LSH band. Candidates are then compared on additional MinHash
    values, `batch_size` at a time for up to `max_batches` batches, and pruned once they are too unlikely to reach the
    threshold. The remaining pairs are verified on their full sets, so there are no false positives. The false negative
    probability is roughly bounded by `miss_probability`, split evenly between the first two stages.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 2e-6,
        batch_size: int = 32,
        max_batches: int = 8,
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability lie between 0 and 1."
            )
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        self.batch_size = batch_size
        self.bands, self.band_rows = _choose_lsh_bands(threshold, miss_probability / 2)
        hash_counts = range(batch_size, batch_size * max_batches + 1, batch_size)
        self.least_matches = [
            _min_matches(n, threshold, miss_probability / 2 / max_batches)
            for n in hash_counts
        ]

    def band_keys(self, sets: ShingleSets) -> np.ndarray:
        """Return one LSH bucket key per set and band. Keys differ across bands."""
        minhashes = sets.signatures(self.bands * self.band_rows, seed=1).astype(
            np.uint64
        )
        salted_hashes = splitmix64(
            minhashes
            + (np.arange(minhashes.shape[1], dtype=np.uint64) << np.uint64(32))
        )
        return (
            salted_hashes.reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def evidence(self, sets: ShingleSets) -> np.ndarray:
        """Return MinHash values for pruning, indexed by batch, set and position.

        These use a different seed from the LSH bands, because every candidate already matches on a band.
        """
        minhashes = sets.signatures(self.batch_size * len(self.least_matches), seed=2)
        return np.ascontiguousarray(
            minhashes.reshape(len(minhashes), -1, self.batch_size).swapaxes(0, 1)
        )

    def prune(
        self, minhashes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that meet the minimum match count after every batch."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(minhashes, self.least_matches, strict=True):
            matches += (batch[left] == batch[right]).sum(axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def verify(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two non-empty sets meet the Jaccard threshold, using exact integer arithmetic."""
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return (
            overlap * self.threshold.denominator
            >= (len(left) + len(right) - overlap) * self.threshold.numerator
        )


def posterior_above(matches: int, num_hashes: int, threshold: float) -> float:
    """Return the probability that the similarity is at least `threshold`, given the match count and a uniform prior.

    The posterior is Beta(matches + 1, num_hashes - matches + 1), whose upper tail is a binomial sum.
    """
    trials = num_hashes + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def _min_matches(num_hashes: int, threshold: float, min_posterior: float) -> int:
    return bisect.bisect_left(
        range(num_hashes),
        min_posterior,
        key=lambda k: posterior_above(k, num_hashes, threshold),
    )


def _choose_lsh_bands(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return (bands, rows per band) that meet `miss_probability` at `threshold`, preferring longer, then fewer bands."""
    for rows, bands in itertools.product(range(16, 0, -1), range(1, MAX_BANDS + 1)):
        if (1 - threshold**rows) ** bands <= miss_probability:
            return bands, rows
    raise ValueError(
        f"{MAX_BANDS} bands cannot reach this miss probability at so low a threshold."
    )
