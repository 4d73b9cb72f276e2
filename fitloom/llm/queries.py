"""Predefined jobs that run each operator in this package on a full table from a data directory."""

from __future__ import annotations

import hashlib
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import warc
from fitloom.llm.decontamination import Decontaminator
from fitloom.llm.importance import ImportanceModel
from fitloom.llm.language import LanguageIdentifier
from fitloom.llm.language_model import LanguageModel
from fitloom.llm.minhash import SimilarityTest
from fitloom.llm.near_duplicates import near_duplicate_groups
from fitloom.llm.pieces import PieceModel, encode_documents
from fitloom.llm.pivot_search import PivotIndex, quantize
from fitloom.llm.product_codes import compress
from fitloom.llm.repeats import remove_duplicate_substrings
from fitloom.llm.starter_findings import train_default_scanner
from fitloom.llm.texts import prepare_for_python_tasks
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.token_files import END_OF_DOCUMENT, read_ranks, write_token_files
from fitloom.llm.url_filter import Rule, UrlFilter
from fitloom.llm.urls import extract_host
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize, scratch_folder
from fitloom.sources.filesystem import exists, list_files
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

SITE_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Hostname keywords that indicate content unsuitable for a training corpus.
ABUSIVE_HOST = r"(?:^|[.-])(?:ads|adult|bets|casino|pills|spam)[.-]"


def sql_equivalent(name: str) -> str:
    """Return the DuckDB query that reproduces the exactly specified columns of the named job."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _is_held_out(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 2


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to dictionary-compressed WARC files, read them back, and return their capture index."""
    folder = output_dir or scratch_folder(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.build_capture_index(warc.read_warc(spark, folder)).drop(
        "path", "offset", "length"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict every document's language."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    model = LanguageIdentifier.fit(documents.filter(~_is_held_out(4)))
    predictions = prepare_for_python_tasks(documents).select(
        "doc_id", model.classify("text").alias("found")
    )
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "found.*"
    ).drop("n_grams")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and forest prediction for each candidate credential in the documents, omitting its value."""
    documents = read_table(spark, data_dir, "documents")
    findings = train_default_scanner(documents).scan(documents, path="source")
    return findings.select(
        "doc_id",
        "start",
        F.length("candidate").alias("length"),
        "probability",
        "is_secret",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document quotes or paraphrases."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_file_counts(
    spark: SparkSession, folder: str, separator: int = END_OF_DOCUMENT
) -> DataFrame:
    """Return the location and length of each document in a folder of flat files of 16-bit token ids."""
    return count_tokens(list_files(spark, folder), separator)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Export all documents as flat token files, index them by scanning for separators, and count tokens per document.

    The files are written to the `tokens` output, and the `index` table records each document's location in them.
    """
    outputs = Outputs(spark, output_dir)
    documents = read_table(spark, data_dir, "documents")
    locations = write_token_files(
        documents, outputs.path("tokens"), read_ranks(ranks_path)
    )
    outputs.tables(
        index=locations.join(
            token_file_counts(spark, outputs.path("tokens")), ["path", "document_no"]
        )
    )
    return spark.read.parquet(outputs.path("index")).select(
        "doc_id", "n_tokens", "terminated"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, after quantising to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024)).toDF(
        "id", "vector"
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("id") % 100 == 0), k=10
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document, and summarise the result per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a 3-word shingle similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityTest(0.85, shingle_words=3)
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, and check that they decode to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), PieceModel(model_path)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model and a unigram model, both trained on 6/7 of the documents."""
    documents = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.filter(~_is_held_out(7)))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    held_out = _is_held_out(7).alias("held_out")
    return model.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark, and resample 5% of those with at least 20 words."""
    documents = read_table(spark, data_dir, "documents")
    sampled_df = ImportanceModel.fit(
        documents, read_table(spark, data_dir, "benchmark")
    ).resample(documents)
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the `block_list` table if no rule matches.

    If that table does not exist, the blocklist consists of the crawled pages whose hostname matches `ABUSIVE_HOST`.
    """
    pages = read_table(spark, data_dir, "pages")
    if exists(spark, f"{data_dir}/block_list.parquet"):
        block_list = read_table(spark, data_dir, "block_list")
    else:
        block_list = pages.filter(extract_host("url").rlike(ABUSIVE_HOST))
    return UrlFilter.of(block_list, SITE_RULES).judge(pages)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to eight bytes, and report the quantisation error per row and per label."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    encoded_df, quantizer, _ = compress(embeddings, "vec_id", "embedding")
    total_error = F.when(F.count("error") == F.count("*"), F.try_sum("error"))
    label_stats = materialize(
        encoded_df.groupBy("label").agg(
            total_error.alias("label_error"), F.count("*").alias("rows")
        )
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantizer.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return lookup_join(
        encoded_df, label_stats, ["label"], null_safe=True, frequency="rows"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
