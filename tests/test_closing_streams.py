"""Tests for windows and sessions finalized by a watermark. All posts are synthetic."""

from datetime import timedelta

import pytest

from fitloom.plans import streams
from fitloom.plans.catalog import sql_equivalents
from fitloom.streaming.running import read_progress
from tests.support import frame, write_table
from tests.test_streaming import SUNDAY_NIGHT, make_post

DAY = 24 * 60
# The hour skipped by New York's DST transition, as an offset in minutes from SUNDAY_NIGHT.
SKIPPED_HOUR = -21 * 60


@pytest.fixture
def elsewhere(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def restart_job(session, job, data_dir, part_name, posts):
    write_table(data_dir, "posts", streams.POST_SCHEMA, posts, part=part_name)
    return job(session, str(data_dir), str(data_dir / "out"))


def test_late_post_merges_open_sessions_and_each_session_is_written_once(
    elsewhere, tmp_path
):
    def ingest_and_get_sessions(part_name, *posts):
        rows = restart_job(
            elsewhere, streams.stream_closed_sessions, tmp_path, part_name, posts
        ).collect()
        minute_offsets = [
            [
                (timestamp - SUNDAY_NIGHT) / timedelta(minutes=1)
                for timestamp in row[1:3]
            ]
            for row in rows
        ]
        return sorted(
            (row.author_id, *span, row.post_count)
            for row, span in zip(rows, minute_offsets, strict=True)
        )

    assert (
        ingest_and_get_sessions(
            "a",
            make_post(1, 0),
            make_post(2, 60),
            make_post(3, 0, author=2),
            make_post(4, 31, author=2),
        )
        == []
    )
    closed_sessions = [(1, 0, 60, 3), (2, 0, 0, 1), (2, 31, 31, 1)]
    assert (
        ingest_and_get_sessions(
            "b", make_post(5, 30), make_post(1, 0, fetch=1), make_post(6, 3 * DAY)
        )
        == closed_sessions
    )
    assert ingest_and_get_sessions(
        "c", make_post(7, 15, author=2), make_post(8, 6 * DAY)
    ) == sorted([*closed_sessions, (1, 3 * DAY, 3 * DAY, 1)])
    batches = frame(
        read_progress(elsewhere, str(tmp_path / "out" / "closed_sessions")), "batch_no"
    )
    assert (batches.late_rows.sum(), batches.state_rows.iloc[-1]) == (1, 2)
