"""Tests for topic models updated incrementally with each batch, using small synthetic documents."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitloom.functions import text
from fitloom.operators.text.online_topics import _infer_block_mixtures
from tests.support import frame


def collect_term_weights(model):
    terms = frame(model.terms, "term")
    return pd.DataFrame(np.stack(terms.weights), terms.term)


def test_mixture_inference_peak_memory_is_below_block_size():
    rng, num_docs = np.random.default_rng(0), 6_000
    entries = {
        "columns": rng.integers(0, 50, 30 * num_docs),
        "values": np.ones(30 * num_docs),
    }
    block = {
        "id": np.arange(num_docs),
        "offsets": 30 * np.arange(num_docs + 1),
        **entries,
    }
    term_weights = 1 + rng.random((50, 3))
    tracemalloc.start()
    mixtures = _infer_block_mixtures(term_weights.sum(axis=0), block, term_weights)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < sum(values.nbytes for values in block.values())
    assert mixtures["known_count"].tolist() == [30] * num_docs and mixtures[
        "topic_shares"
    ].shape == (num_docs, 3)
