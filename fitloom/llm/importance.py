"""Sample documents from a raw corpus to match a target distribution, using importance resampling (Xie et al. 2023).

Both datasets are modelled as distributions over hashed word n-grams. A bucket's *gain* is the log ratio of its target
probability to its corpus probability, and a document's *weight* (its log importance weight) is the sum of its n-gram
gains. The gains are sent to the tasks as one small array, so texts and n-grams are never shuffled. Adding Gumbel noise
to the weights and taking the top k scores samples without replacement in proportion to exp(weight).

All log values are fixed-point integers in thousandths, so sums are exact and samples are reproducible across clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ngram_buckets import NgramBuckets
from fitloom.llm.ranking import RUN_ROWS, with_ranks
from fitloom.llm.texts import iter_chunks, prepare_for_python_tasks
from fitloom.runtime import materialize

LOG_UNITS = 1_000


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """A fitted model holding the gain (target-to-corpus log probability ratio) of each n-gram bucket."""

    buckets: NgramBuckets
    gains: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, target: DataFrame, buckets: NgramBuckets | None = None
    ) -> ImportanceModel:
        """Fit the model on n-gram counts from every full `text` in both DataFrames, with add-one smoothing.

        Null and empty texts are ignored, and rows are not deduplicated. An empty DataFrame gives a uniform distribution.
        """
        buckets = buckets or NgramBuckets()
        corpus_counts, target_counts = (
            (bucket_counts(df, buckets) + 1).astype(float) for df in (corpus, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(
            buckets,
            np.array([math.floor(LOG_UNITS * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, n_features, weight) for every (doc_id, text) row. Other columns are ignored.

        Texts are never truncated. All three metrics are zero for null texts and texts without words.
        """

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                ngram_counts = []
                weights = np.zeros(len(chunk), np.int64)
                for row_ids, bucket_ids in self.buckets.of(chunk["text"]):
                    offsets = np.searchsorted(row_ids, np.arange(len(chunk) + 1))
                    weights += np.diff(
                        np.append(0, self.gains.take(bucket_ids).cumsum())[offsets]
                    )
                    ngram_counts.append(np.diff(offsets))
                metrics = {
                    "n_words": ngram_counts[0],
                    "n_features": sum(ngram_counts),
                    "weight": weights,
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **metrics})

        texts_df = prepare_for_python_tasks(
            documents.select(F.col("doc_id").cast("bigint"), "text")
        )
        return texts_df.mapInArrow(
            compute_weights,
            "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
        )

    def resample(
        self,
        documents: DataFrame,
        share: float = 0.05,
        min_words: int = 20,
        seed: int = 42,
        run_rows: int = RUN_ROWS,
    ) -> DataFrame:
        """Return the output of `weigh` with a Gumbel-perturbed `score` and, for sampled rows, a 1-based `rank`.

        Samples the fraction `share` (row count rounded down) of rows with at least `min_words` words, taking the highest
        scores and breaking ties by lowest id. Duplicate rows count separately and receive consecutive ranks. Rows with a
        null id have a null score and are excluded from sampling. Empty input produces an empty result.
        """
        scored_df = materialize(
            self.weigh(documents).withColumn(
                "score", F.col("weight") + gumbel_noise(seed)
            )
        )
        is_eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
        sample_size = math.floor(
            Fraction(str(share)) * scored_df.filter(is_eligible).count()
        )
        ranked_df = with_ranks(
            scored_df.filter(is_eligible),
            [-F.col("score"), "doc_id"],
            run_rows=run_rows,
        )
        eligible_df = ranked_df.withColumn(
            "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
        )
        return eligible_df.unionByName(
            scored_df.filter(~is_eligible), allowMissingColumns=True
        )


def bucket_counts(documents: DataFrame, buckets: NgramBuckets) -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task emits at most one partial sum per bucket at any input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets.count, np.int64)
        for chunk in iter_chunks(batches):
            sums += sum(
                np.bincount(bucket_ids, minlength=buckets.count)
                for _, bucket_ids in buckets.of(chunk["text"])
            )
        yield pa.record_batch({"bucket": np.flatnonzero(sums), "n": sums[sums > 0]})

    partial_sums_df = prepare_for_python_tasks(documents.select("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_sums_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets.count, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, derived from the first 32 bits of the SHA-256 of `seed:doc_id`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-LOG_UNITS * F.log(-F.log(uniform)))
