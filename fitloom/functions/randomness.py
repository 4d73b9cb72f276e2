"""Deterministic pseudorandom numbers generated by hashing a seed and a row key.

Unlike `rand()`, they do not depend on partitioning or row order, so task retries produce the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike


def random_bits(seed: int, *keys: ColumnLike) -> Column:
    """Return a pseudorandom 64-bit integer, usable as a sort key to randomize row order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: int, *keys: ColumnLike) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, *keys), 11) / float(1 << 53)


def random_index(count: Column | int, seed: int, *keys: ColumnLike) -> Column:
    """Sample an integer uniformly from [0, count)."""
    return F.pmod(random_bits(seed, *keys), F.lit(count))


def normal(seed: int, *keys: ColumnLike) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(1.0 - uniform(seed, *keys, F.lit(0))))
    return radius * F.cos(2.0 * math.pi * uniform(seed, *keys, F.lit(1)))


def add_noise(
    values: ColumnLike,
    stddev: float,
    low: float,
    high: float,
    seed: int,
    key: ColumnLike,
) -> Column:
    """Add independent Gaussian noise to each array element and clip the result to [low, high]."""

    def perturb(value: Column, index: Column) -> Column:
        return F.least(
            F.greatest(value + stddev * normal(seed, key, index), F.lit(low)),
            F.lit(high),
        )

    return F.transform(values, perturb)
