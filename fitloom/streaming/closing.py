"""Stateful streaming aggregations over posts that emit each window or session once, when it closes.

The watermark lags the latest event time by `watermark_delay`. Windows and sessions that end at or before it are final,
so they are appended to `output_dir`/table and evicted from the state store, along with their deduplication state. State
is therefore bounded by `watermark_delay`, however long the stream runs. Late posts behind the watermark are dropped;
`running.read_progress` reports the number dropped and the state size for each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.text import find_keywords
from fitloom.streaming.running import append_to_files, ntz_to_instant, instant_to_ntz


def _with_watermark(posts: DataFrame, watermark_delay: str) -> DataFrame:
    return posts.withColumn("created", ntz_to_instant("created_at")).withWatermark(
        "created", watermark_delay
    )


def closed_keyword_windows(
    posts: DataFrame,
    keywords: Sequence[str],
    window: str,
    slide: str,
    watermark_delay: str,
    output_dir: str,
) -> DataFrame:
    """Return (window_start, keyword, post_count) for all closed sliding windows, counting duplicate posts once."""
    keyword = F.explode(find_keywords("text", keywords)).alias("keyword")
    mentions = (
        _with_watermark(posts, watermark_delay)
        .select("post_id", "created", keyword)
        .dropDuplicates()
    )
    counts = mentions.groupBy(F.window("created", window, slide), "keyword").agg(
        F.count("*").alias("post_count")
    )
    window_start = instant_to_ntz("window.start").alias("window_start")
    return append_to_files(
        counts.select(window_start, "keyword", "post_count"), output_dir
    )


def closed_sessions(
    posts: DataFrame, gap: str, watermark_delay: str, output_dir: str
) -> DataFrame:
    """Return (author_id, session_start, last_post_at, post_count) for closed sessions of posts at most `gap` apart.

    An out-of-order post within the watermark extends an open session or merges two sessions. With the `build_session`
    defaults, each task merges its posts into sessions before the shuffle, so few rows are shuffled even for hot keys.
    """
    deduped = (
        _with_watermark(posts, watermark_delay)
        .select("post_id", "author_id", "created", "created_at")
        .dropDuplicates()
    )
    sessions = deduped.groupBy("author_id", F.session_window("created", gap)).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("last_post_at"),
        F.count("*").alias("post_count"),
    )
    return append_to_files(sessions.drop("session_window"), output_dir)
