"""Analogy and odd-one-out queries on word vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions import arrays
from fitloom.functions.base import let
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.rows import top_per_group
from fitloom.operators.text.similarity import COSINE_DECIMALS


def unit_vectors(lexicon: DataFrame, size: int) -> DataFrame:
    """Return L2-normalised (word, unit) rows for words whose `vector` has `size` finite values, not all zero."""
    is_valid = arrays.is_finite_vector("vector", size) & F.exists(
        "vector", lambda value: value != 0
    )
    return lexicon.filter(is_valid).select(
        "word", arrays.l2_normalize("vector").alias("unit")
    )


@dataclass(frozen=True)
class Analogy:
    """A query for the words nearest to the sum of the `positive` unit vectors minus the sum of the `negative` ones."""

    positive: tuple[str, ...]
    negative: tuple[str, ...] = ()
    answers: int = 10

    def __str__(self) -> str:
        return "-".join(["+".join(self.positive), *self.negative])

    @property
    def words(self) -> list[str]:
        """All query words; these are excluded from the results."""
        return [*self.positive, *self.negative]


def answer_analogies(embeddings: DataFrame, questions: Sequence[Analogy]) -> DataFrame:
    """Scan the output of `unit_vectors` and return the top matches as (question, answer_rank, word, cosine).

    Questions containing an out-of-vocabulary word produce no rows.
    """
    query_rows = embeddings.filter(
        F.col("word").isin([word for question in questions for word in question.words])
    )
    vectors = {row.word: np.array(row.unit) for row in query_rows.collect()}
    scores = []
    for question in questions:
        if all(word in vectors for word in question.words):
            target = sum(vectors[word] for word in question.positive) - sum(
                vectors[word] for word in question.negative
            )
            if norm := np.linalg.norm(target):
                cosine = F.when(
                    ~F.col("word").isin(question.words),
                    arrays.dot("unit", F.lit(target / norm)),
                )
                scores.append(
                    F.struct(F.lit(str(question)), F.lit(question.answers), cosine)
                )

    scored = embeddings.select(
        "word",
        F.inline(
            F.array(*scores).cast(
                "array<struct<question: string, wanted: int, cosine: double>>"
            )
        ),
    )
    order = [F.round("cosine", COSINE_DECIMALS).desc(), "word"]
    ranked = top_per_group(
        scored.dropna(),
        ["question"],
        order,
        max(question.answers for question in questions),
        "answer_rank",
    )
    return ranked.filter(F.col("answer_rank") <= F.col("wanted")).select(
        "question", "answer_rank", "word", "cosine"
    )


def find_odd_one_out(
    groups: DataFrame, key: str, words: str, embeddings: DataFrame, min_size: int = 3
) -> DataFrame:
    """Find the in-vocabulary word least similar to the mean vector of each `words` array.

    Returns `key`, `group_size`, `odd_word` and its `cosine` similarity to the mean.
    """
    members = groups.filter(F.size(words) >= min_size).select(
        key, F.explode(F.array_distinct(words)).alias("word")
    )
    grouped = lookup_join(members, embeddings, ["word"], "inner").groupBy(key)
    collected = grouped.agg(
        F.sort_array(F.collect_list(F.struct("word", "unit"))).alias("members")
    )

    vectors = F.col("members.unit")
    total = F.aggregate(
        F.slice(vectors, 2, F.size(vectors)),
        vectors[0],
        lambda acc, vec: F.zip_with(acc, vec, lambda x, y: x + y),
    )
    cosines = let(
        arrays.l2_normalize(total),
        lambda mean: F.transform(vectors, lambda vec: arrays.dot(vec, mean)),
    )
    scored = collected.filter(F.size("members") >= min_size).withColumn(
        "cosines", cosines
    )
    outlier_index = arrays.argmax(
        F.transform("cosines", lambda cosine: -F.round(cosine, COSINE_DECIMALS))
    )
    return scored.select(
        key,
        F.size("members").alias("group_size"),
        F.get("members.word", outlier_index).alias("odd_word"),
        F.get("cosines", outlier_index).alias("cosine"),
    ).dropna()
