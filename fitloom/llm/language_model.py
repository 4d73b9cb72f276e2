"""Score documents with a hidden Markov model (HMM) language model trained on the corpus with Baum-Welch.

Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-document token is appended. The emission matrix has
one row per distinct training token, so it is stored as a sharded, distributed table. In each training iteration, every
shard sends each corpus block the rows it needs, the block runs the forward-backward algorithm, and the expected counts
are shuffled back to the shards. Only the small start and transition tables are collected to the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.base import index_range
from fitloom.llm.markov import HiddenMarkov
from fitloom.llm.runs import from_lists, lengths_to_offsets, to_lists
from fitloom.llm.spool import Spool
from fitloom.llm.texts import Strings, flat_bytes, hash_strings, to_binaries
from fitloom.llm.token_blocks import (
    BLOCK_TOKENS,
    TokenBlocks,
    join_tokens,
    split_tokens,
)
from fitloom.operators.linalg.blocks import batch_writer, cogroup_tiles, pack, unpack
from fitloom.operators.linalg.hashing import uniform_rows
from fitloom.runtime import task_count

POSTINGS_PER_SHARD = 1 << 19
"""Approximate maximum number of (block, distinct token) pairs per shard."""

_TOKENS_SCHEMA = "shard int, tokens binary, counts binary, size bigint"
_ITERATION_SCHEMA = "shard int, emitted binary, totals array<double>, overall array<double>, senders binary"
_MESSAGES_SCHEMA = "shard int, block int, file string, places array<int>, rows binary"
_REPLIES_SCHEMA = "shard int, block int, file string, counts binary, rows binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True, eq=False)
class ChainParameters:
    """Per-state HMM parameters: start probabilities, transition probabilities and smoothed emission `totals`."""

    start: np.ndarray
    transitions: np.ndarray
    totals: np.ndarray

    def over(self, counts: np.ndarray) -> HiddenMarkov:
        """Build an HMM from expected counts by token and state, smoothed with one pseudocount per token."""
        return HiddenMarkov(
            self.start,
            self.transitions,
            (counts.astype(float) + 1 / len(self.start)) / self.totals,
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted HMM language model, with the token data for each of its `shards` stored in `panels`.

    Out-of-vocabulary tokens are treated as having zero counts, so a single-state model is a unigram model with add-one
    smoothing. `history` holds the log10 likelihood of the training corpus before each iteration.
    """

    panels: DataFrame
    shards: int
    chain: ChainParameters
    train_tokens: int
    distinct_tokens: int
    history: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        states: int = 8,
        rounds: int = 6,
        block_tokens: int = BLOCK_TOKENS,
        shard_mentions: int = POSTINGS_PER_SHARD,
    ) -> LanguageModel:
        """Train on the `text` column without truncating or deduplicating it.

        Null text is treated as empty and other columns are ignored. States are initialized with high self-transition
        probabilities and random emissions, so they quickly specialize in different kinds of text. `block_tokens` and
        `shard_mentions` only limit task size. With no input rows, every token is unseen and has probability 1.
        """
        # An iteration's shuffle files are obsolete once its table is written. A separate session allows eager cleanup.
        session = documents.sparkSession.newSession()
        session.conf.set(
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
        )
        texts_df = documents.select(F.lit(0).cast("bigint").alias("doc_id"), "text")
        blocks = TokenBlocks.of(texts_df, block_tokens, session)
        num_shards = task_count(
            session, blocks.mentions, shard_mentions / 8, shard_mentions
        )
        current_spool = Spool(session, "emissions")
        iteration_df = current_spool.table(
            _initialize_emissions(blocks, num_shards, states)
        )
        vocab_df = blocks.spool.table(
            iteration_df.select("shard", "tokens", "counts", "size")
        )
        blocks.spellings.discard(session)
        vocab_size = vocab_df.agg(F.zeroifnull(F.sum("size"))).first()[0]

        def estimate_chain(
            starts: np.ndarray, transitions: np.ndarray, counts_df: DataFrame
        ) -> ChainParameters:
            totals = (
                _sum_array_column(counts_df, "totals", states)
                + (vocab_size + 1) / states
            )
            return ChainParameters(
                starts / starts.sum(),
                transitions / transitions.sum(axis=1, keepdims=True),
                totals,
            )

        chain = estimate_chain(
            np.ones(states), 1 + 100 * states * np.eye(states), iteration_df
        )
        history = []
        for _ in range(rounds):
            previous_spool = current_spool
            current_spool = Spool(session, "emissions")
            iteration_df = current_spool.table(
                _run_baum_welch_iteration(blocks, num_shards, iteration_df, chain)
            )
            previous_spool.discard(session)
            stats = _sum_array_column(iteration_df, "overall", 1 + states + states**2)
            chain = estimate_chain(
                1 + stats[1 : 1 + states],
                1 + stats[1 + states :].reshape(states, states),
                iteration_df,
            )
            history.append(float(stats[0]))

        join_inputs = vocab_df.select("shard", "tokens", "counts"), iteration_df.select(
            "shard", "emitted"
        ).hint("merge")
        tokens_df, emissions_df = (
            df.repartition(num_shards, "shard") for df in join_inputs
        )
        joined_df = tokens_df.join(emissions_df, "shard")
        shards_df = Spool(session, "language-model").table(
            joined_df, documents.sparkSession
        )
        for spool in (blocks.spool, current_spool):
            spool.discard(session)
        return cls(shards_df, num_shards, chain, blocks.tokens, vocab_size, history)

    def vocabulary(self) -> DataFrame:
        """Return (token, count, emissions) for each training token. The end-of-document token is the empty string."""
        schema = "token binary, count bigint, emissions array<double>"
        chain = self.chain
        write = batch_writer(schema)

        def explode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                emissions = chain.over(
                    _rows(batch["emitted"], len(chain.start))
                ).emissions
                tokens = split_tokens(batch["tokens"])[0]
                counts = _decode_counts(batch["counts"])
                yield write({"token": tokens, "count": counts, "emissions": emissions})

        return self.panels.mapInArrow(explode_shards, schema).withColumn(
            "token", F.col("token").cast("string")
        )

    def score(
        self,
        documents: DataFrame,
        block_tokens: int = BLOCK_TOKENS,
        shard_mentions: int = POSTINGS_PER_SHARD,
    ) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) for each (doc_id, text) row, regardless of its ID.

        `score` is the log10 probability of the full, untruncated text. `base_score` is the same quantity under a
        baseline unigram model with add-one smoothing. `n_known` counts the tokens seen in training. Null or empty text
        is scored as a single end-of-document token. Other columns are ignored, and empty input gives empty output.
        """
        texts_df = documents.select(F.col("doc_id").cast("bigint"), "text")
        blocks = TokenBlocks.of(texts_df, block_tokens, documents.sparkSession)
        spool = blocks.spool
        chain = self.chain
        states = len(self.chain.start)
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)

        def look_up_tokens(shard: pa.Table, requests: pa.Table) -> pa.Table:
            vocab, (tokens, sizes) = split_tokens(shard["tokens"])[0], split_tokens(
                requests["tokens"]
            )
            indices = pc.index_in(tokens, vocab).fill_null(len(vocab)).to_numpy()
            counts = np.append(_decode_counts(shard["counts"]), 0)[indices]
            rows = np.pad(_rows(shard["emitted"], states), ((0, 1), (0, 0)))[indices]
            replies = requests.select(["shard", "block", "file"]).append_column(
                "counts", to_binaries(counts, sizes)
            )
            return replies.append_column(
                "rows", to_binaries(rows.ravel(), sizes * states)
            )

        def score_block(replies: pa.Table) -> pa.Table:
            replies = replies.sort_by("shard")
            doc_ids, lengths, token_ids = spool.get(replies["file"][0].as_py())
            counts = _decode_counts(replies["counts"])
            starts = lengths_to_offsets(lengths)[:-1]
            columns = {
                "doc_id": doc_ids,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0).take(token_ids), starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    (np.log10(counts + 1) - log_total).take(token_ids), starts
                ),
                "score": chain.over(_rows(replies["rows"], states)).log10_likelihoods(
                    token_ids, lengths
                ),
            }
            return pa.table(columns)

        # Replicate each shard across tasks so that a corpus much larger than the training set does not overload it.
        replicas = max(blocks.mentions // (self.shards * shard_mentions), 1)
        shards_df = self.panels.withColumn("copy", F.explode(index_range(replicas)))
        requests_df = (
            blocks.requests(self.shards)
            .drop("counts")
            .withColumn("copy", F.col("block") % replicas)
        )
        replies_df = cogroup_tiles(
            shards_df,
            requests_df,
            ["shard", "copy"],
            self.shards * replicas,
            look_up_tokens,
            _REPLIES_SCHEMA,
        )
        return (
            blocks.in_tasks(replies_df)
            .groupBy("block")
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


def _rows(values: Strings, states: int) -> np.ndarray:
    return flat_bytes(values)[0].view(np.float32).reshape(-1, states)


def _decode_counts(values: Strings) -> np.ndarray:
    return flat_bytes(values)[0].view(np.int64)


def _sum_array_column(df: DataFrame, column: str, size: int) -> np.ndarray:
    sums = np.zeros(size)
    for pos, total in (
        df.select(F.posexplode(column)).groupBy("pos").sum("col").collect()
    ):
        sums[pos] = total
    return sums


def _build_iteration_row(
    shard: pa.Scalar, emission_counts: np.ndarray, stats: np.ndarray, routes: pa.Table
) -> dict[str, list]:
    """Build a shard's _ITERATION_SCHEMA row. `routes` lists the blocks that use it and their token indices in it."""
    stored_counts = emission_counts.astype(np.float32, order="C")
    totals = stored_counts.sum(axis=0, dtype=float)
    row = {
        "emitted": stored_counts.tobytes(),
        "totals": totals,
        "overall": stats,
        "senders": pack(routes),
    }
    return {name: [value] for name, value in {"shard": shard.as_py(), **row}.items()}


def _initialize_emissions(
    blocks: TokenBlocks, num_shards: int, states: int
) -> DataFrame:
    """Count each shard's tokens and split the counts across states with weights seeded by the token hash."""
    schema = _TOKENS_SCHEMA + _ITERATION_SCHEMA.removeprefix("shard int")
    write = batch_writer(schema)

    def initialize_shard(requests: pa.Table) -> pa.Table:
        requested_tokens, sizes = split_tokens(requests["tokens"])
        encoded = requested_tokens.dictionary_encode()
        tokens = encoded.dictionary
        indices = encoded.indices
        counts = np.bincount(indices, from_lists(requests["counts"])[0]).astype(
            np.int64
        )
        weights = np.exp(4 * uniform_rows(hash_strings(tokens), states))
        emission_counts = counts[:, None] * weights / weights.sum(axis=1, keepdims=True)
        routes = requests.select(["shard", "block", "file"]).append_column(
            "places", to_lists(indices, sizes)
        )
        vocab = {
            "tokens": join_tokens(tokens, [len(tokens)]),
            "counts": [counts.tobytes()],
            "size": [len(tokens)],
        }
        return pa.table(
            write(
                vocab
                | _build_iteration_row(
                    requests["shard"][0], emission_counts, np.zeros(0), routes
                )
            )
        )

    return (
        blocks.requests(num_shards)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(initialize_shard, schema)
    )


def _run_baum_welch_iteration(
    blocks: TokenBlocks, num_shards: int, df: DataFrame, chain: ChainParameters
) -> DataFrame:
    """Run one Baum-Welch iteration.

    Each block sends its log likelihood, start counts and transition counts in `overall` on its first message.
    """
    spool = blocks.spool
    states = len(chain.start)
    write = batch_writer(_ITERATION_SCHEMA)

    def scatter_emissions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            routes = unpack(shard["senders"][0])
            indices, sizes = from_lists(routes["places"])
            rows = _rows(shard["emitted"], states).take(indices, axis=0)
            yield from routes.append_column(
                "rows", to_binaries(rows.ravel(), sizes * states)
            ).to_batches()

    def run_e_step(messages: pa.Table) -> pa.Table:
        messages = messages.sort_by("shard")
        _, lengths, token_ids = spool.get(messages["file"][0].as_py())
        model = chain.over(_rows(messages["rows"], states)).in_single_precision()
        starts, transitions, emission_counts, log_likelihood = model.expected_counts(
            token_ids, lengths
        )
        rows = to_binaries(
            emission_counts.astype(np.float32).ravel(),
            from_lists(messages["places"])[1] * states,
        )
        stats = [
            np.concatenate([log_likelihood, starts, transitions], axis=None),
            *[None] * (len(messages) - 1),
        ]
        return (
            messages.drop_columns("rows")
            .append_column("rows", rows)
            .append_column("overall", pa.array(stats))
        )

    def sum_counts(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        indices = from_lists(messages["places"])[0].astype(np.intp)
        emission_counts = np.transpose(
            [
                np.bincount(indices, counts)
                for counts in _rows(messages["rows"], states).T
            ]
        )
        stats = (
            from_lists(messages["overall"])[0]
            .reshape(-1, 1 + states + states**2)
            .sum(axis=0)
        )
        return pa.table(
            write(
                _build_iteration_row(
                    key[0],
                    emission_counts,
                    stats,
                    messages.drop_columns(["rows", "overall"]),
                )
            )
        )

    messages_df = blocks.in_tasks(
        df.select("emitted", "senders").mapInArrow(scatter_emissions, _MESSAGES_SCHEMA)
    )
    counts_df = messages_df.groupBy("block").applyInArrow(
        run_e_step, f"{_MESSAGES_SCHEMA}, overall array<double>"
    )
    return (
        counts_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(sum_counts, _ITERATION_SCHEMA)
    )
