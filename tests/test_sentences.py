"""Test sentence splitting with learnt abbreviations on synthetic text."""

import math

import pytest

from fitloom.operators.text.sentences import SentenceSplitter
from fitloom.runtime import local_table
from tests.support import write_table

REVIEW_SCHEMA = "review_id bigint, review string"


@pytest.mark.parametrize(("text", "count"), [("a. a. a.", 3), ("a a a", 1), (None, 0)])
def test_learns_no_abbreviations_when_all_or_no_words_end_with_period(
    spark, text, count
):
    reviews_df = local_table(spark, [(1, text)], REVIEW_SCHEMA)
    splitter = SentenceSplitter.fit(reviews_df, "review")
    assert (
        splitter.abbreviations.count(),
        splitter.split(reviews_df, "review_id", "review").count(),
    ) == (0, count)
