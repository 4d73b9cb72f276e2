"""Online latent Dirichlet allocation (LDA) over incremental loads of documents.

Within a load, topics are fitted by stochastic variational inference: each mini-batch moves them towards its own
estimate with a decaying learning rate (Hoffman, Blei and Bach 2010). Each block runs several updates per pass, and the
results are averaged across blocks. The posterior from one load becomes the prior for the next (Broderick et al. 2013).
Earlier loads therefore still contribute without being reread, and each load only updates the terms it contains.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import to_columns
from fitloom.operators.frames.rows import top_per_group
from fitloom.operators.linalg.blocks import Block, concatenate
from fitloom.operators.linalg.factors import Factors
from fitloom.operators.linalg.hashing import uniform_rows
from fitloom.operators.linalg.sparse import (
    entry_row_indices,
    slice_rows,
    to_sparse_blocks,
)
from fitloom.operators.text.topics import digamma, infer_topic_mixtures
from fitloom.operators.text.vocabulary import TermMatrix
from fitloom.runtime import local_table, materialize

_DOCUMENTS_PER_BATCH = 256
_TERM_SCHEMA = "term string, weights array<double>"
_STATE_SCHEMA = "topics int, documents bigint"
_MIXTURE_SCHEMA = (
    "id bigint, known_count bigint, topic_shares array<double>, log_likelihood double"
)


@dataclass(frozen=True)
class LearningRateSchedule:
    """Learning rate (offset + t) ** -decay for update t of a load. Each pass covers the load in `batches` updates."""

    passes: int = 30
    batches: int = 24
    offset: float = 50.0
    decay: float = 0.7

    def of_pass(self, pass_no: int) -> np.ndarray:
        """Return the learning rate for each update in the given pass."""
        return (
            self.offset + pass_no * self.batches + np.arange(1, self.batches + 1)
        ) ** -self.decay


@dataclass(frozen=True, eq=False)
class OnlineTopics:
    """Online LDA model. `terms` has (term, weights): per topic, the prior 1 / topics plus the total expected count."""

    terms: DataFrame
    topics: int
    documents: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, num_topics: int) -> OnlineTopics:
        """Create an untrained model."""
        return cls(local_table(spark, [], _TERM_SCHEMA), num_topics)

    def updated(
        self,
        load: TermMatrix,
        schedule: LearningRateSchedule | None = None,
        seed: int = 0,
    ) -> OnlineTopics:
        """Return the model updated with a load of term counts, adding any new terms. An empty load is a no-op."""
        if not load.row_count:
            return self
        schedule = schedule or LearningRateSchedule()
        topics = self.topics

        def init_rows(indices: np.ndarray) -> np.ndarray:
            return np.hstack(
                [
                    1 + uniform_rows(indices, topics, seed) / 4,
                    np.full((len(indices), topics), 1 / topics),
                ]
            )

        # Each term's row holds its current weights followed by its prior weights from before this load.
        with to_sparse_blocks(load.rows, min_rows=500) as blocks:
            if self.documents:
                rows = Factors.of_rows(
                    blocks, self._rows_for(load, 1 / topics), load.width, 2 * topics
                )
                rows = rows.map(lambda prior: np.hstack([prior, prior]))
            else:
                rows = Factors.start(blocks, load.width, 2 * topics, init_rows)
            absent_sums = _totals(
                self.terms.join(load.vocabulary, "term", "left_anti"), topics
            )
            for pass_no in range(schedule.passes):
                totals, steps = rows.total(partial(np.sum, axis=0)) + np.tile(
                    absent_sums, 2
                ), schedule.of_pass(pass_no)
                swept, _ = rows.sweep(
                    partial(
                        _run_online_updates,
                        steps,
                        load.row_count,
                        totals,
                        seed + pass_no,
                    )
                )
                rows = swept.map(partial(_blend_topic_weights, np.prod(1 - steps)))
            updates = load.vocabulary.join(rows.to_rows(), "column").select(
                "term", F.slice("factors", 1, topics)
            )
        merged = self.terms.join(updates.toDF("term", "learnt"), "term", "outer")
        terms = materialize(
            merged.select("term", F.coalesce("learnt", "weights").alias("weights"))
        )
        return replace(self, terms=terms, documents=self.documents + load.row_count)

    def mixtures(self, documents: TermMatrix) -> DataFrame:
        """Return (id, known_count, topic_shares, log_likelihood) for each document with at least one known term.

        Out-of-vocabulary terms are ignored. The likelihood covers the known tokens, given the document's topic mixture.
        """
        if not (self.documents and documents.row_count):
            return local_table(self.terms.sparkSession, [], _MIXTURE_SCHEMA)
        with to_sparse_blocks(documents.rows, min_rows=500) as blocks:
            rows = Factors.of_rows(
                blocks, self._rows_for(documents, 0.0), documents.width, self.topics
            )
            mixture_blocks = rows.project(
                partial(_infer_block_mixtures, _totals(self.terms, self.topics))
            )
        with mixture_blocks:
            return mixture_blocks.to_rows(
                lambda block: [block], _MIXTURE_SCHEMA
            ).filter(F.col("known_count") > 0)

    def top_terms(self, num_terms: int) -> DataFrame:
        """Return (topic, term_rank, term, probability) for the most probable terms of each topic."""
        entries = self.terms.select(
            "term", F.posexplode("weights").alias("topic", "weight")
        )
        top = top_per_group(
            entries, ["topic"], [F.desc("weight"), "term"], num_terms, "term_rank"
        )
        probability = (
            F.col("weight") / F.lit(_totals(self.terms, self.topics))[F.col("topic")]
        )
        return top.select(
            "topic", "term_rank", "term", probability.alias("probability")
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables, overwriting any existing model at `path`."""
        self.terms.write.parquet(f"{path}/terms", "overwrite")
        state = local_table(
            self.terms.sparkSession, [(self.topics, self.documents)], _STATE_SCHEMA
        )
        state.write.parquet(f"{path}/state", "overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OnlineTopics:
        """Load a model written by `save`."""
        state = spark.read.schema(_STATE_SCHEMA).parquet(f"{path}/state").first()
        return cls(spark.read.schema(_TERM_SCHEMA).parquet(f"{path}/terms"), *state)

    def _rows_for(self, matrix: TermMatrix, default_weight: float) -> DataFrame:
        weights = F.coalesce(
            "weights", F.array_repeat(F.lit(default_weight), self.topics)
        )
        return matrix.vocabulary.join(self.terms, "term", "left").select(
            "column", weights.alias("factors")
        )


def perplexity() -> Column:
    """Return an aggregate expression for the per-token perplexity of the output of `mixtures`."""
    return F.exp(-F.sum("log_likelihood") / F.sum("known_count")).alias("perplexity")


def _totals(terms: DataFrame, num_topics: int) -> np.ndarray:
    return np.array(
        terms.agg(
            *[
                F.zeroifnull(F.sum(weight))
                for weight in to_columns("weights", num_topics)
            ]
        ).first()
    )


def _run_online_updates(
    steps: np.ndarray,
    load_rows: int,
    totals: np.ndarray,
    seed: int,
    block: Block,
    rows: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run mini-batch updates locally and return the accumulated counts, weighted by the block's share of the load."""
    (weights, prior), (total, prior_total) = np.hsplit(rows, 2), np.hsplit(totals, 2)
    block_rows = len(block["id"])
    retention = 1.0
    delta = np.zeros(weights.shape)
    for rate, batch_no in zip(
        steps, np.random.default_rng(seed).permutation(len(steps)), strict=True
    ):
        start = batch_no * block_rows // len(steps)
        end = max((batch_no + 1) * block_rows // len(steps), start + 1)
        batch = slice_rows(block, slice(start, end))
        term_ids = batch["columns"]
        current = (
            prior[term_ids]
            + retention * (weights[term_ids] - prior[term_ids])
            + delta[term_ids]
        )
        current_total = (
            prior_total + retention * (total - prior_total) + delta.sum(axis=0)
        )
        _, counts = infer_topic_mixtures(
            np.exp(digamma(current) - digamma(current_total)).T, batch
        )
        expected = (
            np.transpose([np.bincount(term_ids, row, len(rows)) for row in counts])
            * load_rows
            / (end - start)
        )
        retention = (1 - rate) * retention
        delta = (1 - rate) * delta + rate * expected
    return delta * block_rows / load_rows, 0.0


def _blend_topic_weights(kept: float, swept: np.ndarray) -> np.ndarray:
    weights, prior, delta = np.hsplit(swept, 3)
    return np.hstack([prior + kept * (weights - prior) + delta, prior])


def _infer_block_mixtures(totals: np.ndarray, block: Block, rows: np.ndarray) -> Block:
    is_known = rows.any(axis=1)
    rows = np.where(is_known[:, None], rows, 1.0)
    infer = partial(
        _infer_batch_mixtures,
        is_known,
        np.exp(digamma(rows) - digamma(totals)).T.copy(),
        rows / totals,
    )
    batch_starts = range(0, len(block["id"]), _DOCUMENTS_PER_BATCH)
    results = [
        infer(slice_rows(block, slice(start, start + _DOCUMENTS_PER_BATCH)))
        for start in batch_starts
    ]
    return {"id": block["id"], **concatenate(results)}


def _infer_batch_mixtures(
    is_known: np.ndarray,
    likelihoods: np.ndarray,
    probabilities: np.ndarray,
    block: Block,
) -> Block:
    rows = entry_row_indices(block)
    cols = block["columns"]
    counts = block["values"] * is_known[cols]
    # A fixed iteration count keeps each document's mixture independent of the other documents in its block.
    gamma, _ = infer_topic_mixtures(
        likelihoods.take(cols, axis=1),
        block | {"values": counts},
        steps=60,
        tolerance=0.0,
    )
    topic_shares = (gamma / gamma.sum(axis=0)).T
    log_probs = np.log((topic_shares[rows] * probabilities[cols]).sum(axis=1))
    sums = {
        "known_count": np.bincount(rows, counts),
        "log_likelihood": np.bincount(rows, counts * log_probs),
    }
    return {"topic_shares": topic_shares, **sums}
