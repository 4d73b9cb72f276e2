"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into short passages and embedded in a shared latent space. Every document passage is
compared with the item passages by cosine similarity; short items are matched against passages of similar length. The
document text around each similar passage is then verified against the item by longest common subsequence (LCS), which
tolerates substitutions, insertions and deletions, and by searching for the item's answer.

Documents are searched in place and embedded once. Item embeddings are written to the shared directory in size-bounded
blocks that each task reads sequentially, so benchmark size affects neither the results nor the number of passes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.latent import (
    LatentSpace,
    Passages,
    Vocabulary,
    TokenizedTexts,
    choose_strides,
)
from fitloom.llm.runs import mark_run_starts
from fitloom.llm.spool import Spool
from fitloom.llm.texts import iter_chunks, prepare_for_python_tasks
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.linalg.blocks import batch_writer
from fitloom.runtime import collect_bounded, local_table, materialize

BLOCK_BYTES = 512 << 10
MAX_BLOCKS = 1_000_000
CLOSING_WORDS = 3
"""Number of trailing words used as the answer when an item has none, treating it as a completion task. Not applied
if these words would make up more than a quarter of the item."""

CANDIDATES_SCHEMA = "doc_id bigint, item_id bigint, cosine double, lcs_ratio double, longest_run int, answer_found boolean"

_COSINES_PER_BATCH = 1 << 22
_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class Decontaminator:
    """A benchmark contamination detector with configurable thresholds.

    A document leaks an item if a window of up to twice the item's length contains `paraphrase_ratio` of the item's
    words in order, `answered_ratio` of them with the answer nearby, or `quoted_words` of them consecutively. Windows
    are checked around each passage with a similarity of at least `min_cosine`. The latent space has up to `rank`
    dimensions and is fitted on all item and document passages. Term weighting and search also cover all documents.
    """

    rank: int = 128
    min_cosine: float = 0.5
    paraphrase_ratio: float = 0.7
    answered_ratio: float = 0.5
    quoted_words: int = 13
    block_bytes: int = BLOCK_BYTES

    def matches(
        self, documents: DataFrame, benchmark: DataFrame, answer_col: str | None = None
    ) -> DataFrame:
        """Return all candidate pairs of a document (doc_id, text) and a benchmark item (item_id, text).

        The result has the CANDIDATES_SCHEMA columns plus `is_leak`. `answer_col` optionally names the benchmark's answer
        column. Words are case-insensitive alphanumeric sequences. Null texts and texts without words match nothing.
        Rows with the same id, including null, are merged by taking the maximum of each metric. Texts are never
        truncated. Other columns are ignored, and empty input produces no matches.
        """
        texts_df = documents.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
        answer_expr = F.make_valid_utf8(
            F.col(answer_col).cast("string") if answer_col else F.lit("")
        )
        items_df = benchmark.select(
            F.col("item_id").cast("bigint"), F.make_valid_utf8("text"), answer_expr
        )
        items_df = materialize(
            items_df.toDF("item_id", "text", "answer").dropna(subset="text").distinct()
        )
        vocabulary = Vocabulary(items_df)
        pairs_df = local_table(documents.sparkSession, [], CANDIDATES_SCHEMA)
        if vocabulary.size:
            space = LatentSpace.fit(
                vocabulary,
                prepare_for_python_tasks(texts_df),
                items_df.select("text"),
                self.rank,
            )
            pairs_df = self._search(prepare_for_python_tasks(texts_df), items_df, space)

        metrics_df = pairs_df.groupBy("doc_id", "item_id").agg(
            *[F.max(name).alias(name) for name in pairs_df.columns[2:]]
        )
        min_ratio = F.when(F.col("answer_found"), self.answered_ratio).otherwise(
            self.paraphrase_ratio
        )
        return metrics_df.withColumn(
            "is_leak",
            (F.col("lcs_ratio") >= min_ratio)
            | (F.col("longest_run") >= self.quoted_words),
        )

    def report(
        self, documents: DataFrame, benchmark: DataFrame, answer_col: str | None = None
    ) -> DataFrame:
        """Return (doc_id, contaminated, item_ids, lcs_ratio) for every document row.

        `item_ids` lists the leaked items, and `lcs_ratio` is their highest ratio, or 0 if there are none.
        """
        leaks = (
            self.matches(documents, benchmark, answer_col)
            .filter("is_leak")
            .groupBy("doc_id")
        )
        leaks = leaks.agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("lcs_ratio").alias("ratio"),
        )
        joined_df = lookup_join(
            documents.select("doc_id"), materialize(leaks), ["doc_id"], null_safe=True
        )
        return joined_df.select(
            "doc_id",
            F.col("ratio").isNotNull().alias("contaminated"),
            F.coalesce("items", F.array().cast("array<bigint>")).alias("item_ids"),
            F.zeroifnull("ratio").alias("lcs_ratio"),
        )

    def _search(
        self, texts_df: DataFrame, items_df: DataFrame, space: LatentSpace
    ) -> DataFrame:
        """Find candidate pairs (CANDIDATES_SCHEMA) in a single pass over the texts.

        Each task caches the first few item blocks and rereads the rest for every chunk.
        """
        spool = Spool(texts_df.sparkSession, "benchmark")
        write_batch = batch_writer(CANDIDATES_SCHEMA)
        columns = [field.split()[0] for field in CANDIDATES_SCHEMA.split(",")]

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, self.block_bytes):
                block = _ItemBlock.content(space, chunk)
                strides = pa.array([list(block["queries"])], pa.list_(pa.int64()))
                yield pa.record_batch(
                    {
                        "file": [spool.put(block)],
                        "size": [chunk.nbytes],
                        "strides": strides,
                    }
                )

        total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0]
        coalesced_df = items_df.coalesce(1 + total_bytes // self.block_bytes)
        manifest_df = materialize(
            coalesced_df.mapInArrow(
                write_blocks, "file string, size bigint, strides array<bigint>"
            )
        )
        files, sizes, strides = zip(
            *collect_bounded(manifest_df, MAX_BLOCKS, "blocks of items"), strict=True
        )
        cached_files = files[: np.cumsum(sizes).searchsorted(_BUFFER_BYTES)]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_cache = {file: spool.get(file) for file in cached_files}
            for chunk in iter_chunks(batches, 1 << 19):
                doc_tokens, doc_ids = (
                    TokenizedTexts.of(chunk["text"]),
                    chunk["doc_id"].to_pylist(),
                )
                doc_embeddings = {
                    stride: space.embed(doc_tokens, stride)
                    for stride in set().union(*strides)
                }
                for block in (
                    _ItemBlock(**(block_cache.get(file) or spool.get(file)))
                    for file in files
                ):
                    if rows := list(
                        block.examine(
                            doc_ids, doc_tokens, doc_embeddings, self.min_cosine
                        )
                    ):
                        yield write_batch(
                            dict(zip(columns, zip(*rows, strict=True), strict=True))
                        )

        return texts_df.mapInArrow(search_partition, CANDIDATES_SCHEMA)


@dataclass(frozen=True)
class _ItemBlock:
    """A block of tokenized and embedded benchmark items.

    `word_fields` holds the tokenized item texts followed by their answers. `queries` maps each stride to the item
    indices and embeddings of its passages.
    """

    item_ids: list[int | None]
    word_fields: Mapping[str, Any]
    queries: Mapping[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def content(space: LatentSpace, items: pa.RecordBatch) -> dict[str, Any]:
        """Build the block's fields as plain containers from a chunk of (item_id, text, answer) rows."""
        tokens = TokenizedTexts.of(items["text"])
        queries = {}
        lengths = np.diff(tokens.offsets)
        strides = choose_strides(lengths)
        for stride in np.unique(strides[lengths > 0]).tolist():
            passages, embeddings = space.embed(tokens, stride)
            stride_mask = strides[passages.rows] == stride
            queries[stride] = passages.rows[stride_mask], embeddings[stride_mask]
        tokens_with_answers = TokenizedTexts.of(
            pa.concat_arrays([items["text"], items["answer"]])
        )
        return {
            "item_ids": items["item_id"].to_pylist(),
            "word_fields": vars(tokens_with_answers),
            "queries": queries,
        }

    def examine(
        self,
        doc_ids: list,
        texts: TokenizedTexts,
        doc_embeddings: Mapping[int, tuple[Passages, np.ndarray]],
        min_cosine: float,
    ) -> Iterator[tuple]:
        """Yield a CANDIDATES_SCHEMA row for each run of neighbouring passages that are similar to the same item."""
        item_tokens = TokenizedTexts(**self.word_fields)
        doc_to_item_vocab = (
            pc.index_in(texts.spellings, item_tokens.spellings).fill_null(-1).to_numpy()
        )
        for stride, queries in self.queries.items():
            passages, embeddings = doc_embeddings[stride]
            item_indices, hits, cosines = _find_similar_pairs(
                embeddings, *queries, min_cosine
            )
            is_run_start = mark_run_starts(item_indices, passages.rows[hits])
            is_run_start[1:] |= np.diff(hits) > 2
            for start, end in itertools.pairwise(
                [*np.flatnonzero(is_run_start), len(hits)]
            ):
                doc_idx = passages.rows[hits[start]]
                item_idx = item_indices[start]
                tokens = item_tokens[item_idx].tolist()
                answer = item_tokens[len(self.item_ids) + item_idx].tolist()
                if not answer and len(tokens) >= 4 * CLOSING_WORDS:
                    answer = tokens[-CLOSING_WORDS:]
                margin = len(tokens) + len(answer)
                low = passages.starts[hits[start]] - margin
                high = passages.starts[hits[end - 1]] + 2 * stride + margin
                region = doc_to_item_vocab[texts[doc_idx][max(low, 0) : high]].tolist()
                metrics = longest_windowed_subsequence(tokens, region) / len(
                    tokens
                ), longest_common_run(tokens, region)
                has_answer = longest_common_run(answer, region) == len(answer) > 0
                yield doc_ids[doc_idx], self.item_ids[item_idx], float(
                    cosines[start:end].max()
                ), *metrics, has_answer


def _find_similar_pairs(
    vectors: np.ndarray, query_items: np.ndarray, queries: np.ndarray, min_cosine: float
) -> list[np.ndarray]:
    """Return item indices, passage indices and cosines of pairs at or above `min_cosine`, sorted by item and passage."""
    hits = []
    batch_size = 1 + _COSINES_PER_BATCH // (1 + len(vectors))
    for start in range(0, len(queries), batch_size):
        cosines = vectors @ queries[start : start + batch_size].T
        passage_indices, query_indices = np.divmod(
            np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
        )
        hits.append(
            (
                query_items[start + query_indices],
                passage_indices,
                cosines[passage_indices, query_indices],
            )
        )
    item_indices, passage_indices, cosines = map(
        np.concatenate, zip(*hits, strict=True)
    )
    order = np.lexsort((passage_indices, item_indices))
    return [item_indices[order], passage_indices[order], cosines[order]]


def _position_bitmasks(tokens: Sequence[int]) -> dict[int, int]:
    """Map each token to a bitmask of the positions where it occurs."""
    masks: dict[int, int] = {}
    for position, token in enumerate(tokens):
        masks[token] = masks.get(token, 0) | 1 << position
    return masks


def longest_common_subsequence(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length using bit-parallel dynamic programming, with one integer per table row (Hyyrö 2004)."""
    row = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(_position_bitmasks(item).get, text)):
        matched = row & mask
        row = (row + matched | row - matched) & full_mask
    return len(item) - row.bit_count()


def longest_windowed_subsequence(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the maximum LCS length over sliding windows of twice the item's length, stepping by half its length."""
    window_size = 2 * len(item)
    step = max(len(item) // 2, 1)
    starts = range(0, max(len(text) - window_size, 0) + step, step)
    return max(
        longest_common_subsequence(item, text[start : start + window_size])
        for start in starts
    )


def longest_common_run(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the length of the longest contiguous token sequence shared by both inputs."""
    masks, length = _position_bitmasks(item), 0
    run_ends = {
        position: masks[token] for position, token in enumerate(text) if token in masks
    }
    while run_ends:
        extended_runs = (
            (position, mask & run_ends.get(position - 1, 0) << 1)
            for position, mask in run_ends.items()
        )
        run_ends, length = {
            position: mask for position, mask in extended_runs if mask
        }, length + 1
    return length
