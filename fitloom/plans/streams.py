"""Structured Streaming jobs on file sources. Reruns with the same `output_dir` process only new files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.catalog import job
from fitloom.plans.screenings import FEATURES, screening_examples
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming import closing, posts
from fitloom.streaming.scoring import Scorer, score_stream

KEYWORDS = ("quolvex", "camera", "screen")
LATENESS = "2 days"
POST_SCHEMA = "post_id bigint, author_id bigint, created_at timestamp_ntz, fetched_at timestamp_ntz, text string"
SCREENING_SCHEMA = (
    "patient_id bigint, preg_count int, glucose_concentration int, blood_pressure int, skin_thickness int, "
    "serum_insulin int, bmi double, pedigree_function double, age int"
)


def _stream_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "posts", POST_SCHEMA)


@job
def stream_keyword_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the posts that mention each keyword in one-hour windows sliding every 30 minutes."""
    output_path = Outputs(spark, output_dir).path("keyword_counts")
    return posts.count_keywords(
        _stream_posts(spark, data_dir), KEYWORDS, "1 hour", "30 minutes", output_path
    )


@job
def stream_author_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each author's posts. A session ends after more than 30 minutes of inactivity."""
    output_path = Outputs(spark, output_dir).path("author_sessions")
    return posts.track_sessions(
        _stream_posts(spark, data_dir), timedelta(minutes=30), output_path
    )


@job
def stream_closed_keyword_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each one-hour window's final keyword counts and evict its state once the two-day watermark passes it."""
    post_stream = _stream_posts(spark, data_dir)
    output_path = Outputs(spark, output_dir).path("closed_keyword_windows")
    return closing.closed_keyword_windows(
        post_stream, KEYWORDS, "1 hour", "30 minutes", LATENESS, output_path
    )


@job
def stream_closed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each author session once, when no late post within the two-day watermark can extend it."""
    output_path = Outputs(spark, output_dir).path("closed_sessions")
    return closing.closed_sessions(
        _stream_posts(spark, data_dir), "30 minutes", LATENESS, output_path
    )


@job
def stream_post_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream, emitting each post exactly once regardless of how often or how late it is fetched."""
    return posts.append_deduplicated_posts(
        _stream_posts(spark, data_dir),
        Outputs(spark, output_dir).path("distinct_posts"),
    )


@job
def stream_post_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the sentiment of posts as they arrive."""
    output_path = Outputs(spark, output_dir).path("post_sentiment")
    return posts.score_post_sentiment(
        _stream_posts(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        output_path,
    )


@job
def stream_screening_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of screenings. The first run fits and saves the model; later runs reuse it."""
    outputs = Outputs(spark, output_dir)
    model_path = outputs.path("screening_model")
    if Scorer.load(spark, model_path) is None:
        Scorer.fit(screening_examples(spark, data_dir), FEATURES).save(
            spark, model_path
        )
    screening_stream = stream_table(spark, data_dir, "screenings", SCREENING_SCHEMA)
    return score_stream(
        screening_stream,
        "patient_id",
        Scorer.load(spark, model_path),
        outputs.path("screening_scores"),
    )
