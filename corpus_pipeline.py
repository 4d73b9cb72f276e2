"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
columns. Rows with the same `doc_id` are kept or dropped together, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import Decontaminator
from fitloom.llm.language import LanguageIdentifier
from fitloom.llm.near_duplicates import near_duplicate_groups
from fitloom.llm.pieces import PieceModel, encode_documents
from fitloom.llm.starter_findings import train_default_scanner
from fitloom.llm.texts import prepare_for_python_tasks
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize, scratch_folder
from fitloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the labelled documents."""
    return prepare_for_python_tasks(docs).filter(
        ~LanguageIdentifier.fit(docs).classify("text")["rejected"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Documents with null, empty or blank text are never treated as duplicates.
    """
    return _exclude_documents(docs, near_duplicate_groups(docs).filter(~F.col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item in the `benchmark` table. Null and empty texts are kept."""
    return _exclude_documents(
        docs,
        Decontaminator()
        .matches(docs, read_table(spark, sf_dir, "benchmark"))
        .filter("is_leak"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document, using `source` as its file path, and recompute `n_chars`.

    No documents are dropped. Empty text stays empty; null text stays null and gets a null `n_chars`.
    """
    redacted_df = docs.withColumn(
        "text", train_default_scanner(docs).redact("text", "source")
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and return (doc_id, ids, n_tokens, round_trip).

    Empty text produces no token IDs, and null text produces nulls.
    """
    return encode_documents(docs, PieceModel())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `doc_id`. Rows are packed into a struct to avoid name collisions."""
    packed_df = docs.select("doc_id", F.struct("*").alias("document"))
    excluded_ids_df = materialize(excluded_df.select("doc_id"))
    return lookup_join(
        packed_df, excluded_ids_df, ["doc_id"], "left_anti", null_safe=True
    ).select("document.*")
