"""Streaming jobs over fetched posts. Each writes its result to `folder`/table and returns that table as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column
from fitloom.functions.text import find_keywords
from fitloom.operators.text.sentiment import score_sentiment
from fitloom.runtime import materialize
from fitloom.sources.stores import AppendOnlyTable, KeyedTable
from fitloom.streaming.running import append_to_files, deduplicate_stream, store_batches

WEEK_BUCKETS = 256

_COUNT_SCHEMA = "window_start timestamp_ntz, keyword string, post_count bigint"
_SESSION_SCHEMA = "author_id bigint, session_start timestamp_ntz, last_post_at timestamp_ntz, post_count bigint"
_SCORE_SCHEMA = (
    "post_id bigint, fetched_at timestamp_ntz, polarity_score double, sentiment string"
)


def _period(timestamp: ColumnLike, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, independent of the session time zone."""
    elapsed = column(timestamp) - F.expr("TIMESTAMP_NTZ'0001-01-01'")
    return F.floor(elapsed.cast("bigint") / duration.total_seconds())


def _week(timestamp: ColumnLike) -> Column:
    return _period(timestamp, timedelta(weeks=1))


def append_deduplicated_posts(
    posts: DataFrame, folder: str, lateness: str | None = None
) -> DataFrame:
    """Deduplicate posts by `post_id` and append the first occurrence of each."""
    return append_to_files(
        deduplicate_stream(posts, ["post_id"], "created_at", lateness), folder
    )


def count_keywords(
    posts: DataFrame,
    keywords: Sequence[str],
    window: str,
    slide: str,
    folder: str,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain the count of distinct posts mentioning each keyword, per sliding window over `created_at`.

    Streaming state is only used for deduplication. Each batch's counts are added to the stored counts for the affected weeks.
    """
    mentions = posts.select(
        "post_id",
        "created_at",
        F.explode(find_keywords("text", keywords)).alias("keyword"),
    )
    windowed = mentions.select(
        "post_id",
        "keyword",
        F.window("created_at", window, slide)["start"].alias("window_start"),
    )
    deduplicated = deduplicate_stream(
        windowed, windowed.columns, "window_start", lateness
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "keyword").agg(
            F.sum("post_count").alias("post_count")
        )

    table = KeyedTable(
        posts.sparkSession,
        f"{folder}/table",
        _COUNT_SCHEMA,
        sum_counts,
        _week("window_start"),
        WEEK_BUCKETS,
    )
    increments = deduplicated.withColumn("post_count", F.lit(1))
    store_batches(
        increments,
        lambda batch, batch_id: table.upsert(sum_counts(batch), batch_id),
        folder,
    )
    return table.read()


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("last_post_at").alias("last_post_at"),
        F.sum("post_count").alias("post_count"),
    ]


def join_sessions(
    pieces: DataFrame, gap: timedelta, within: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` apart, partitioned by author and the `within` columns."""
    partition_cols = {f"_part_{i}": expr for i, expr in enumerate(within)}
    window_spec = Window.partitionBy("author_id", *partition_cols).orderBy(
        "session_start", "last_post_at"
    )
    max_prior_end = F.max("last_post_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pieces.withColumns(partition_cols).withColumn(
        "_opens", F.col("session_start") > max_prior_end + F.lit(gap)
    )
    sessionized = flagged.withColumn("_session", F.count_if("_opens").over(window_spec))
    return (
        sessionized.groupBy("author_id", *partition_cols, "_session")
        .agg(*_session_aggregates())
        .select(*pieces.columns)
    )


def track_sessions(
    posts: DataFrame, gap: timedelta, folder: str, lateness: str | None = None
) -> DataFrame:
    """Sessionize each author's posts, allowing at most `gap` between consecutive posts. A late post may merge two sessions.

    Posts in the same period of length `gap` always share a session, so they are pre-aggregated. This limits the window
    function's input to one row per period, even for very active authors. Sessions are stored by week so that a batch
    rewrites only the affected weeks; the few sessions that cross a week boundary are merged on read.
    """
    key = ["post_id", "author_id", "created_at"]
    deduplicated = deduplicate_stream(posts.select(*key), key, "created_at", lateness)
    week = _week("session_start")
    table = KeyedTable(
        posts.sparkSession,
        f"{folder}/table",
        _SESSION_SCHEMA,
        partial(join_sessions, gap=gap, within=[week]),
        week,
        WEEK_BUCKETS,
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        session_cols = {
            "session_start": F.col("created_at"),
            "last_post_at": F.col("created_at"),
            "post_count": F.lit(1),
        }
        post_sessions = batch.withColumns(session_cols).select(
            "author_id", *session_cols
        )
        period = _period("session_start", gap)
        aggregated = post_sessions.groupBy(
            "author_id", week.alias("week"), period.alias("period")
        ).agg(*_session_aggregates())
        table.upsert(aggregated.select(*post_sessions.columns), batch_id)

    store_batches(deduplicated, upsert_batch, folder)
    sessions = table.read()
    near_week_boundary = _week(F.col("session_start") - gap) != _week(
        F.col("last_post_at") + gap
    )
    return sessions.filter(~near_week_boundary).union(
        join_sessions(sessions.filter(near_week_boundary), gap)
    )


def score_post_sentiment(
    posts: DataFrame, lexicon: DataFrame, folder: str, lateness: str | None = None
) -> DataFrame:
    """Append a sentiment score for each distinct (`post_id`, `fetched_at`) pair."""
    key = ["post_id", "fetched_at"]
    table = AppendOnlyTable(posts.sparkSession, f"{folder}/table", _SCORE_SCHEMA)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        scores = score_sentiment(materialize(batch), key, "text", lexicon)
        table.append(scores.select(*key, "polarity_score", "sentiment"), batch_id)

    store_batches(
        deduplicate_stream(posts.select(*key, "text"), key, "fetched_at", lateness),
        append_batch,
        folder,
    )
    return table.read()
