"""A blocked Bloom filter (Putze, Sanders and Singler 2007) built with Spark from a column of any size.

Each key hashes to one block of eight 64-bit words (one cache line) and sets one bit in each word, so a lookup costs a
single memory access. False positives are possible, but false negatives are not.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column
from fitloom.functions.randomness import random_bits, random_index
from fitloom.operators.linalg.blocks import numpy_udf, to_numpy

MAX_BYTES = 64 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True, eq=False)
class BlockedBloomFilter:
    """A Bloom filter stored as an array with one row of 64-bit words per block."""

    blocks: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: float = 16,
        max_bytes: int = MAX_BYTES,
    ) -> BlockedBloomFilter:
        """Build a filter from all non-null keys. At 16 bits per key, the false positive rate is about 0.1%.

        The filter is sent to every task, so its size is capped at `max_bytes`. Once the cap is reached, additional keys
        increase the false positive rate.
        """
        keys_df = df.select(key).dropna()
        num_blocks = max(
            min(
                math.ceil(keys_df.count() * bits_per_key / (8 * _BLOCK_BYTES)),
                max_bytes // _BLOCK_BYTES,
            ),
            1,
        )
        hashes_df = keys_df.select(*_hash_key(key, num_blocks)).toDF("block", "bits")
        words = [
            F.bit_or(F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"))
            for word in range(_WORDS_PER_BLOCK)
        ]
        populated_blocks = (
            hashes_df.groupBy("block").agg(F.array(*words).alias("words")).toArrow()
        )
        blocks = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
        blocks[to_numpy(populated_blocks["block"])] = to_numpy(
            populated_blocks["words"]
        ).reshape(-1, _WORDS_PER_BLOCK)
        return cls(blocks)

    def may_contain(self, key: ColumnLike) -> Column:
        """Return a column that is false for null or definitely absent keys. Only each key's two hashes leave the JVM."""
        blocks = self.blocks

        def probe(block_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
            return (
                blocks[block_ids]
                >> (bits[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK) & 63)
                & 1
            ).all(axis=1)

        return column(key).isNotNull() & numpy_udf(probe, "boolean")(
            *_hash_key(key, len(blocks))
        )


def _hash_key(key: ColumnLike, num_blocks: int) -> tuple[Column, Column]:
    """Return the key's block index and a hash that supplies six bits for each word in the block."""
    return random_index(num_blocks, 1, key), random_bits(2, key)
