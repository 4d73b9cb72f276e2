"""A single perceptron, trained by iterative parameter mixing (McDonald et al., 2010)."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from fitloom.operators.linalg.blocks import Block, Blocks
from fitloom.operators.linear.model import LinearModel
from fitloom.operators.linear.newton import labelled_rows
from fitloom.operators.validation.examples import EXAMPLE_COLUMNS, is_training

_BATCH_ROWS = 16


def _train_on_block(
    start: np.ndarray, rate: float, seed: int, block: Block
) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Train for one epoch on a block.

    Return the final and mean weights (both multiplied by the row count), the row count and the misclassification count.
    """
    features, labels = labelled_rows(block)
    signed_rows = (
        np.column_stack([np.ones(len(labels)), features]) * (2 * labels - 1)[:, None]
    )
    batches = np.array_split(
        np.random.default_rng(seed).permutation(signed_rows),
        math.ceil(len(signed_rows) / _BATCH_ROWS),
    )
    weights = start.copy()
    weight_sum = np.zeros_like(start)
    error_count = 0
    for batch in batches:
        misclassified = batch[batch @ weights <= 0]
        weights += rate * misclassified.sum(axis=0)
        weight_sum += weights
        error_count += len(misclassified)
    return (
        weights * len(signed_rows),
        weight_sum / len(batches) * len(signed_rows),
        len(signed_rows),
        error_count,
    )


def fit_perceptron(
    examples: DataFrame,
    width: int,
    rate: float,
    max_passes: int = 100,
    tolerance: float = 0.01,
) -> LinearModel:
    """Train a perceptron on 0/1 labels, starting from zero weights.

    For linearly separable classes, training ends with weights that classify every row correctly. Otherwise the weights
    never converge, so their running mean is returned once an epoch changes it by less than `tolerance` times its norm.
    """
    weights = mean_weights = np.zeros(width + 1)
    with Blocks.of(examples.filter(is_training()).select(*EXAMPLE_COLUMNS)) as blocks:
        for epoch in range(1, max_passes + 1 if blocks.row_count else 0):
            final_sum, mean_sum, row_count, error_count = blocks.reduce(
                partial(_train_on_block, weights, rate, epoch)
            )
            if not error_count:
                return LinearModel.from_coefficients(weights)
            weights = final_sum / row_count
            delta = (mean_sum / row_count - mean_weights) / epoch
            mean_weights = mean_weights + delta
            if np.linalg.norm(delta) < tolerance * np.linalg.norm(mean_weights):
                break
    return LinearModel.from_coefficients(mean_weights)
