"""Term weights and word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.operators.text import vectors, weighting
from fitloom.operators.text.skip_gram import train_word_vectors
from fitloom.operators.text.vectors import Analogy
from fitloom.plans.catalog import job
from fitloom.plans.messages import read_messages
from fitloom.plans.posts import read_latest_posts
from fitloom.runtime import materialize, repartition_small_scan
from fitloom.sources.tables import read_table

LEXICON_VECTOR_SIZE = 32
ANALOGIES = (
    Analogy(("woman", "king"), ("man",), answers=5),
    Analogy(("girl", "father"), ("boy",), answers=3),
)


def _read_unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.unit_vectors(
        read_table(spark, data_dir, "lexicon"), LEXICON_VECTOR_SIZE
    )


@job
def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsmoothed and smoothed TF-IDF weights for each (document, term) pair in `documents`."""
    documents = read_table(spark, data_dir, "documents")
    corpus_size = documents.count()
    bags = materialize(
        repartition_small_scan(documents, "doc_id").select(
            "doc_id", text.bag(text.terms("text")).alias("bag")
        )
    )
    return weighting.term_rows(
        bags, "doc_id", weighting.document_frequencies(bags)
    ).select(
        "doc_id",
        "term",
        weighting.plain_weight("doc_id", corpus_size).alias("plain_weight"),
        weighting.smooth_weight("doc_id", corpus_size).alias("smooth_weight"),
    )


@job
def word_vector_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train skip-gram word vectors on the forum messages, treating each line as a sentence."""
    lines = read_messages(spark, data_dir).select(
        "message_id", F.posexplode(text.lines("raw_text"))
    )
    sentences = lines.select(
        F.struct("message_id", "pos").alias("id"), text.words("col").alias("words")
    )
    word_vectors = train_word_vectors(sentences, size=100, window=3)
    lemmas = read_table(spark, data_dir, "lexicon").select("word", "lemma")
    return word_vectors.join(lemmas, "word", "left").select(
        "word", "word_count", "lemma", "vector"
    )


@job
def word_analogies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve analogies such as woman + king - man using the lexicon's pre-trained vectors."""
    return vectors.answer_analogies(_read_unit_vectors(spark, data_dir), ANALOGIES)


@job
def odd_hashtag_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtag least similar to the others in each post with at least three in-vocabulary hashtags."""
    tags = read_latest_posts(spark, data_dir).select(
        "post_id", F.transform("hashtags", lambda tag: F.lower(tag)).alias("tags")
    )
    return vectors.find_odd_one_out(
        tags, "post_id", "tags", _read_unit_vectors(spark, data_dir)
    )
