"""Store a corpus as dictionary-encoded token blocks, and build their lookup requests to a sharded vocabulary.

Each block assigns local ids to its distinct tokens in hash order, and the vocabulary is range-partitioned by hash.
Concatenating the shards' responses for a block therefore gives a lookup table indexed by its local token ids. Blocks
are written once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.runs import mark_run_starts, find_runs, to_lists
from fitloom.llm.spool import Spool
from fitloom.llm.texts import (
    Strings,
    split_on_whitespace,
    iter_chunks,
    prepare_for_python_tasks,
    hash_strings,
)
from fitloom.operators.frames.ordering import with_row_index
from fitloom.runtime import materialize

BLOCK_TOKENS = 1 << 22

REQUESTS_SCHEMA = "shard int, block int, file string, tokens binary, counts array<int>"


@dataclass(frozen=True, eq=False)
class TokenBlocks:
    """A corpus in `count` blocks. `index` maps block ids to files; `mentions` sums per-block distinct token counts.

    A block's `file` holds its document ids, document lengths and local token ids. Its `token_file` holds the token
    strings and is stored separately in `spellings`, because only `requests` needs it.
    """

    spool: Spool
    spellings: Spool
    index: DataFrame
    count: int
    tokens: int
    mentions: int

    @classmethod
    def of(
        cls, documents: DataFrame, block_tokens: int, reader_session: SparkSession
    ) -> TokenBlocks:
        """Tokenize (doc_id, text) rows into blocks of whole documents, for use in `reader_session`."""
        spool = Spool(reader_session, "token-blocks")
        vocab_spool = Spool(reader_session, "token-spellings")

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for chunk in iter_chunks(batches, block_tokens):
                tokens, lengths = split_on_whitespace(chunk["text"])
                # Copy the ids, because a slice would keep the entire batch of texts in memory.
                doc_ids = pa.concat_arrays([chunk["doc_id"]])
                buffer.append(
                    (doc_ids, lengths, tokens.view(pa.binary()).dictionary_encode())
                )
                if sum(len(encoded) for *_, encoded in buffer) >= block_tokens:
                    yield _write_block(spool, vocab_spool, buffer)
                    buffer = []
            if buffer:
                yield _write_block(spool, vocab_spool, buffer)

        manifest = prepare_for_python_tasks(documents).mapInArrow(
            write_blocks, "file string, token_file string, size bigint, distinct bigint"
        )
        manifest = materialize(
            manifest.withColumn("serial", F.monotonically_increasing_id())
        )
        indexed = with_row_index(manifest, ["serial"]).withColumn(
            "block", F.col("position").cast("int")
        )
        totals = manifest.agg(
            F.count("*"), F.zeroifnull(F.sum("size")), F.zeroifnull(F.sum("distinct"))
        ).first()
        return cls(
            spool,
            vocab_spool,
            spool.table(indexed.select("block", "file", "token_file"), reader_session),
            *totals,
        )

    def in_tasks(self, df: DataFrame) -> DataFrame:
        """Repartition rows by `block`, with one partition per block."""
        return df.repartitionById(max(self.count, 1), "block")

    def requests(self, num_shards: int) -> DataFrame:
        """Return REQUESTS_SCHEMA rows with the space-delimited distinct tokens and their counts per block and shard."""
        vocab_spool = self.spellings

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                joined, counts = vocab_spool.get(row["token_file"])
                tokens = split_tokens(joined)[0]
                shard_ids = (
                    (hash_strings(tokens) >> np.uint64(32)) * np.uint64(num_shards)
                    >> np.uint64(32)
                ).astype(np.int32)
                starts, sizes = find_runs(mark_run_starts(shard_ids))
                block_cols = {
                    "block": np.full(len(starts), row["block"], np.int32),
                    "file": [row["file"]] * len(starts),
                }
                token_cols = {
                    "tokens": join_tokens(tokens, sizes),
                    "counts": to_lists(counts, sizes),
                }
                yield pa.record_batch(
                    {"shard": shard_ids[starts], **block_cols, **token_cols}
                )

        return self.in_tasks(self.index).mapInArrow(build_requests, REQUESTS_SCHEMA)


def _write_block(
    spool: Spool, vocab_spool: Spool, chunks: list[tuple]
) -> pa.RecordBatch:
    """Write chunks of (document ids, lengths, encoded tokens) as one block, and return its index row."""
    doc_ids, lengths, encoded_chunks = zip(*chunks, strict=True)
    encoded = pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
    order = np.argsort(hash_strings(encoded.dictionary))
    token_ids = np.argsort(order).astype(np.int32).take(encoded.indices.to_numpy())
    tokens = join_tokens(encoded.dictionary.take(order), [len(order)])
    counts = np.bincount(token_ids).astype(np.int32)
    files = spool.put(
        (pa.concat_arrays(doc_ids), np.concatenate(lengths), token_ids)
    ), vocab_spool.put((tokens, counts))
    row = dict(
        zip(
            ("file", "token_file", "size", "distinct"),
            (*files, len(token_ids), len(order)),
            strict=True,
        )
    )
    return pa.RecordBatch.from_pylist([row])


def join_tokens(tokens: pa.Array, sizes: np.ndarray | list[int]) -> pa.Array:
    """Join each non-empty run of tokens into one space-delimited value. This is safe as tokens never contain spaces."""
    return pc.binary_join(to_lists(tokens, sizes), b" ")


def split_tokens(joined: Strings) -> tuple[pa.Array, np.ndarray]:
    """Invert `join_tokens`, returning the flattened tokens and the token count per value."""
    token_lists = pc.split_pattern(
        joined.combine_chunks() if isinstance(joined, pa.ChunkedArray) else joined, " "
    )
    return token_lists.flatten(), pc.list_value_length(token_lists).to_numpy().astype(
        np.int64
    )
