"""Lexicon-based sentiment scoring, following VADER (Hutto and Gilbert 2014)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.functions.base import any_of, let
from fitloom.functions.scalars import is_finite, safe_divide
from fitloom.operators.frames.joins import lookup_join

# From the paper: the negation multiplier, its lookback window, and the constant that normalises a sum to (-1, 1).
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
NORMALISATION = 15
NEGATIONS = ("not", "no", "never")


def _mark_negated(words: Column) -> Column:
    def mark_word(word: Column, position: Column) -> Column:
        preceding = (
            F.get(words, position - distance)
            for distance in range(1, NEGATION_WINDOW + 1)
        )
        return F.struct(
            word.alias("word"),
            any_of(token.isin(*NEGATIONS) for token in preceding).alias("negated"),
        )

    return F.transform(words, mark_word)


def score_sentiment(
    df: DataFrame, keys: Sequence[str], text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Return one row of sentiment scores per text, based on the `valence` of its words in the lexicon.

    `polarity_score` ranges from -1 to 1, and `sentiment` labels its sign. The positive, negative and neutral scores
    are proportions that sum to 1, or are all 0 for a text without words.
    """
    words = df.select(
        *keys, F.inline_outer(let(text.words(text_column), _mark_negated))
    )
    with_valence = lookup_join(
        words, lexicon.filter(is_finite("valence")).select("word", "valence"), ["word"]
    )
    valence = F.coalesce("valence", F.lit(0.0)) * F.when(
        F.col("negated"), NEGATION_FACTOR
    ).otherwise(1.0)
    sums = with_valence.groupBy(*keys).agg(
        F.round(F.sum(valence), 6).alias("total"),
        F.sum(F.when(valence > 0, valence + 1).otherwise(0.0)).alias("positive"),
        F.sum(F.when(valence < 0, 1 - valence).otherwise(0.0)).alias("negative"),
        F.count_if(F.col("word").isNotNull() & (valence == 0)).alias("neutral"),
    )

    total = F.col("total")
    labels = ("positive", "negative", "neutral")
    return sums.select(
        *keys,
        (total / F.sqrt(total * total + NORMALISATION)).alias("polarity_score"),
        *[
            safe_divide(label, sum(map(F.col, labels)), 0).alias(f"{label}_score")
            for label in labels
        ],
        F.when(total > 0, "POSITIVE")
        .when(total < 0, "NEGATIVE")
        .otherwise("NEUTRAL")
        .alias("sentiment"),
    )
