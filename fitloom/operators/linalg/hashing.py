"""Randomness inside tasks that depends only on whole numbers, such as a seed and an id."""

from __future__ import annotations

import numpy as np


def splitmix64_hash(*parts: np.ndarray | int) -> np.ndarray:
    """Mix whole numbers, with broadcasting, by the SplitMix64 finaliser."""
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = state + np.asarray(part).astype(np.uint64) + 0x9E3779B97F4A7C15
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return state


def uniform_rows(numbers: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """For each number, its own row of `count` uniform values between -0.5 and 0.5."""
    return uniform_at(numbers[:, None], np.arange(count), seed)


def uniform_at(numbers: np.ndarray, places: np.ndarray, seed: int = 0) -> np.ndarray:
    """For each number, the value at one place of its row in `uniform_rows`."""
    return (splitmix64_hash(seed, numbers, places) >> 11) / float(1 << 53) - 0.5
