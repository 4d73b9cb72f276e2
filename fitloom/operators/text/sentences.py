"""Punkt-style sentence segmentation with unsupervised abbreviation detection (Kiss and Strunk 2006).

A word is an abbreviation if it nearly always ends in a period, more often than sentence boundaries can explain. Its
score is a log-likelihood ratio, boosted for internal periods and penalised for length and occurrences without a period.
No word list or labelled data is required. Words are delimited by Unicode whitespace.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.parsing import matches
from fitloom.functions.text import SPACE
from fitloom.operators.frames.joins import keep_matching, lookup_join
from fitloom.operators.text.counts import term_counts
from fitloom.runtime import materialize

PERIOD_AFTER_ABBREVIATION = 0.99

_NON_SPACE = rf"[^{SPACE}]"


@dataclass(frozen=True, eq=False)
class SentenceSplitter:
    """Fitted sentence splitter. `abbreviations` has (abbreviation, with_period, without_period, score); `small_words`
    has each `word` that occurs in lowercase in the corpus."""

    abbreviations: DataFrame
    small_words: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, text: str, min_score: float = 0.3) -> SentenceSplitter:
        """Learn abbreviations from a single word count. None are detected if all words or no words end in a period."""
        counts = materialize(
            term_counts(df, [], F.regexp_extract_all(text, F.lit(f"{_NON_SPACE}+"), 0))
        )
        has_period = F.col("term").endswith(".")
        count = F.col("term_count")
        sums = [
            F.sum(F.when(condition, count).otherwise(0))
            for condition in (has_period, ~has_period)
        ]
        period_count, other_count = counts.agg(*sums).first()
        period_rate = (
            period_count / (period_count + other_count)
            if period_count and other_count
            else None
        )

        stem = F.regexp_replace(F.lower("term"), r"\.\z", "")
        candidates = counts.filter(
            matches(stem, r"\p{L}++(?:\.\p{L}++)*+") & F.lit(period_rate is not None)
        )
        stem_counts = (
            candidates.groupBy(stem)
            .agg(*sums)
            .toDF("abbreviation", "with_period", "without_period")
        )
        with_period = F.col("with_period")
        without_period = F.col("without_period")
        inner_periods = F.regexp_count("abbreviation", F.lit(r"\."))
        num_letters = F.length("abbreviation") - inner_periods
        period_llr, no_period_llr = (
            _log_likelihood_ratios(period_rate) if period_rate else (0.0, 0.0)
        )
        llr = 2 * (with_period * period_llr + without_period * no_period_llr)
        score = (
            llr
            * (inner_periods + 1)
            * F.exp(-num_letters)
            * F.pow(num_letters, -without_period)
        )
        scored = stem_counts.withColumn("score", score).filter(
            (with_period > 0) & (F.col("score") >= min_score)
        )
        return cls(
            materialize(scored),
            counts.filter(F.col("term") == F.lower("term")).select("term").toDF("word"),
        )

    def split(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return (key, sentence_no, sentence), with sentences trimmed but otherwise verbatim. Blank texts are dropped.

        A sentence ends at any word ending in '.', '!' or '?'. An abbreviation only ends a sentence if the next word is
        capitalised and also occurs in lowercase elsewhere, which suggests it is not a proper noun.
        """
        # Split at every candidate boundary. Fragments keep their leading whitespace so they can be concatenated again.
        trimmed = F.regexp_replace(text, rf"(?<!{SPACE}){SPACE}++\z", "")
        segmented = df.repartition(key).select(
            key, F.split(trimmed, rf"(?<=[.!?])(?={SPACE})").alias("fragment")
        )
        first_words = F.transform(
            "fragment", lambda fragment: F.regexp_extract(fragment, f"{_NON_SPACE}+", 0)
        )
        paired = segmented.withColumn(
            "following", F.slice(first_words, 2, F.size("fragment"))
        )
        fragments = paired.select(
            key, F.posexplode(F.arrays_zip("fragment", "following"))
        ).select(key, "pos", "col.*")
        last_word = F.regexp_extract(
            "fragment", rf"(?<!{_NON_SPACE})({_NON_SPACE}+)\.\z", 1
        )
        abbreviations = self.abbreviations.select("abbreviation", "score")
        scored = lookup_join(
            fragments.withColumn("abbreviation", F.lower(last_word)),
            abbreviations,
            ["abbreviation"],
        )

        is_abbreviation = F.col("score").isNotNull()
        is_ambiguous = is_abbreviation & F.col("following").rlike(r"^\p{Lu}")
        with_join_key = scored.withColumn(
            "word", F.when(is_ambiguous, F.lower("following"))
        )
        # Keep the lookup small: only the few lowercase words that appear capitalised after an abbreviation are needed.
        starters = keep_matching(
            self.small_words,
            materialize(with_join_key.select("word").distinct()),
            ["word"],
        )
        flagged = lookup_join(
            with_join_key,
            materialize(starters.withColumn("is_starter", F.lit(True))),
            ["word"],
        )

        preceding_rows = (
            Window.partitionBy(key)
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sentence_no = (
            F.count_if(~is_abbreviation | F.col("is_starter").isNotNull())
            .over(preceding_rows)
            .cast("int")
        )
        numbered = flagged.filter(F.col("fragment") != "").withColumn(
            "sentence_no", sentence_no
        )
        merged = F.array_join(
            F.sort_array(F.collect_list(F.struct("pos", "fragment")))["fragment"], ""
        )
        return numbered.groupBy(key, "sentence_no").agg(
            F.regexp_replace(merged, rf"\A{SPACE}+", "").alias("sentence")
        )


def _log_likelihood_ratios(base_rate: float) -> tuple[float, float]:
    """Return the log-likelihood ratios of a period, and of no period, after an abbreviation versus after any word."""
    return math.log(PERIOD_AFTER_ABBREVIATION / base_rate), math.log(
        (1 - PERIOD_AFTER_ABBREVIATION) / (1 - base_rate)
    )
