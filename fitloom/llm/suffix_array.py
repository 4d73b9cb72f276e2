"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), for one bounded shard of text.

A sample of suffixes, those starting at selected residues modulo a period, is ranked first. The residues are chosen so
that any two positions land in the sample when shifted by a common offset smaller than the period. Two suffixes whose
first `period` bytes match can then be compared with two rank lookups, however long their common prefix is. The suffix
array is built one bucket at a time, so only the ranks and one bucket's sort keys are held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from fitloom.llm.runs import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from fitloom.llm.texts import sliding_values

PERIOD = 16
BUCKET_SUFFIXES = 1 << 15


def difference_cover(period: int) -> np.ndarray:
    """Return about sqrt(2 * period) residues whose pairwise differences cover every residue modulo `period`.

    The cover is a short consecutive run, followed by residues spaced by the length of that run.
    """
    step = math.isqrt(period // 2) + 1
    return np.unique(
        np.concatenate([np.arange(step), np.arange(step - 1, period // 2 + step, step)])
        % period
    )


class SuffixSorter:
    """Sorts the suffixes of a byte array using a ranked difference cover sample. `period` must be a power of 2, >= 2."""

    def __init__(self, text: np.ndarray, period: int = PERIOD) -> None:
        self._text, self._period = text, period
        self._prefixes = sliding_values(text, f"V{period}")
        in_cover = np.isin(np.arange(period), difference_cover(period))
        shifted_in_cover = in_cover[
            np.add.outer(np.arange(period), np.arange(period)) % period
        ]
        self._steps = (
            (shifted_in_cover[:, None] & shifted_in_cover[None, :])
            .argmax(axis=2)
            .ravel()
        )
        self._ranks = self._rank(np.flatnonzero(np.resize(in_cover, len(text))))

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the given start positions in suffix order, in buckets of about `bucket_size`.

        Suffixes with the same first two bytes always share a bucket.
        """
        bucket_keys = sliding_values(self._text, ">u2")[suffixes].astype(np.uint16)
        bucketed = suffixes[np.argsort(bucket_keys, kind="stable")]
        counts = np.bincount(bucket_keys)
        offsets = lengths_to_offsets(counts)
        for key_range in slices_by_weight(counts, bucket_size):
            yield self._resolve_ties(
                *self._by_prefix(
                    bucketed[offsets[key_range.start] : offsets[key_range.stop]]
                )
            )

    def _by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Radix sort suffixes by their first `period` bytes, and mark the start of each run of equal prefixes."""
        byte_pairs = self._prefixes[suffixes].view(">u2").reshape(-1, self._period // 2)
        digits = np.ascontiguousarray(byte_pairs.T, np.uint16)
        order = np.lexsort(digits[::-1])
        return suffixes[order], mark_run_starts(*digits.take(order, axis=1))

    def _rank(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. Every offset is a multiple of the period, so lookups stay in the sample.

        Positions past the end get decreasing negative ranks, so a suffix sorts before any longer one it is a prefix of.
        """
        end = len(self._text)
        ranks = np.zeros(end + self._period, np.int32)
        ranks[end:] = -1 - np.arange(self._period)
        (order, is_run_start), indices, offset = (
            self._by_prefix(sample),
            np.arange(len(sample)),
            self._period,
        )
        while len(order):
            starts, sizes = find_runs(is_run_start)
            ranks[order] = current_ranks = np.repeat(indices[starts], sizes)
            tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
            order, indices = order[tied], indices[tied]
            shifted = order + offset
            keys = (current_ranks[tied] << 32) + np.where(
                shifted < end, ranks.take(shifted, mode="clip"), end - 1 - shifted
            )
            key_order = np.argsort(keys, kind="stable")
            order = order[key_order]
            is_run_start = mark_run_starts(keys[key_order])
            offset = 2 * offset
        return ranks

    def _resolve_ties(self, order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Sort all runs of equal prefixes with a vectorized quicksort, comparing suffixes to pivots by sample rank."""
        starts, sizes = find_runs(is_run_start)
        residue_mask = self._period - 1
        rng = np.random.default_rng(0)
        while len(tied := np.flatnonzero(sizes > 1)):
            starts, sizes = starts[tied], sizes[tied]
            indices = concat_ranges(starts, sizes)
            suffixes = order[indices]
            pivots = np.repeat(
                order[starts + (sizes * rng.random()).astype(np.int64)], sizes
            )
            offsets = self._steps[
                (suffixes & residue_mask) * self._period + (pivots & residue_mask)
            ]
            signs = np.sign(
                self._ranks[suffixes + offsets] - self._ranks[pivots + offsets]
            )
            partition_ids = np.repeat(np.arange(1, 3 * len(sizes), 3), sizes) + signs
            order[indices] = suffixes[
                np.argsort(
                    partition_ids.astype(np.min_scalar_type(3 * len(sizes))),
                    kind="stable",
                )
            ]
            sizes = np.bincount(partition_ids)
            starts = indices[lengths_to_offsets(sizes)[:-1]]
        return order
