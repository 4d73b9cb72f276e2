"""Export a corpus as flat token files for training: 16-bit token ids, with a separator after each document."""

from __future__ import annotations

import base64
import itertools
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.texts import iter_chunks
from fitloom.runtime import materialize, repartition_small_scan
from fitloom.sources import filesystem

# The public byte-level BPE vocabulary, its pre-tokenization regex, and the id reserved for the document separator.
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_DOCUMENT = 50_256


def read_ranks(path: str | os.PathLike | None = None) -> bytes:
    """Read a BPE rank file, defaulting to DEFAULT_RANKS in the folder set by the TOKENIZER_DIR environment variable."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)).read_bytes()


def load_encoding(rank_data: bytes) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the contents of a BPE rank file."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    if max(ranks.values()) >= END_OF_DOCUMENT:
        raise ValueError(f"All ids have to be below the separator, {END_OF_DOCUMENT}.")
    return tiktoken.Encoding(
        "bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def write_token_files(
    documents: DataFrame, output_dir: str, rank_data: bytes
) -> DataFrame:
    """Tokenize (doc_id, text) rows without truncation, write one file per task, and return (doc_id, path, document_no).

    Null texts are treated as empty. Null ids and duplicate rows are kept, other columns are ignored, and empty input
    writes no files. Files from earlier exports or failed task attempts stay in `output_dir` but are not in the result.
    """
    output_dir = filesystem.qualify_path(documents.sparkSession, output_dir)
    filesystem.make_folder(documents.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        path = f"{output_dir}/{uuid.uuid4().hex}.tokens"
        docs_written = 0
        for first_chunk in chunks:
            encode = load_encoding(rank_data).encode_ordinary
            with filesystem.create_in_task(path) as stream:
                for chunk in itertools.chain([first_chunk], chunks):
                    for text in chunk["text"].to_pylist():
                        stream.write(
                            np.array(
                                [*encode(text or ""), END_OF_DOCUMENT], "<u2"
                            ).tobytes()
                        )
                    locations = {
                        "path": [path] * len(chunk),
                        "document_no": docs_written + np.arange(len(chunk)),
                    }
                    docs_written += len(chunk)
                    yield pa.record_batch({"doc_id": chunk["doc_id"], **locations})

    input_df = repartition_small_scan(
        documents.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
    )
    return materialize(
        input_df.mapInArrow(
            write_partition, "doc_id bigint, path string, document_no bigint"
        )
    )
