"""Test that streams restarted after a stop or failure match a single batch run. All posts are synthetic."""

from datetime import datetime, timedelta

import pytest

from fitloom.plans import streams
from fitloom.plans.catalog import sql_equivalents
from fitloom.sources.tables import stream_table
from fitloom.streaming.posts import append_deduplicated_posts
from tests.support import write_table

SUNDAY_NIGHT = datetime(2024, 3, 10, 23, 0)


def make_post(post_id, minutes, text="good camera", author=1, fetch=0):
    return (
        post_id,
        author,
        SUNDAY_NIGHT + timedelta(minutes=minutes),
        SUNDAY_NIGHT + timedelta(days=30 + fetch),
        text,
    )


POST_BATCHES = [
    [
        make_post(1, 0),
        make_post(1, 0),
        make_post(2, 60, "Not a good SCREEN"),
        make_post(3, 90.001, None),
        make_post(4, 0, author=2),
    ],
    [
        make_post(1, 0),
        make_post(2, 60, "camera", fetch=1),
        make_post(5, 30, "screens and cameras"),
        make_post(6, -30_000),
    ],
    [make_post(7, 29.999), make_post(8, 200)],
]


def write_post_batch(data_dir, batch_no):
    write_table(data_dir, "lexicon", "word string, valence double", [("good", 2.0)])
    return write_table(
        data_dir,
        "posts",
        streams.POST_SCHEMA,
        POST_BATCHES[batch_no],
        part=f"arrival-{batch_no}",
    )


def test_deduplication_keeps_first_record_per_post(spark, tmp_path):
    first_run, second_run = (
        set(
            streams.stream_post_dedup(
                spark, write_post_batch(tmp_path, batch_no), str(tmp_path / "out")
            ).collect()
        )
        for batch_no in (0, 1)
    )
    assert first_run == set(POST_BATCHES[0])
    assert second_run == first_run | set(POST_BATCHES[1][2:])


def test_existing_table_without_checkpoint_raises(spark, tmp_path):
    (tmp_path / "out" / "keyword_counts" / "table").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        streams.stream_keyword_counts(
            spark, write_post_batch(tmp_path, 0), str(tmp_path / "out")
        )


def test_watermark_drops_only_posts_past_lateness_threshold(spark, tmp_path):
    for batch_no in (0, 1):
        posts_df = stream_table(
            spark, write_post_batch(tmp_path, batch_no), "posts", streams.POST_SCHEMA
        )
        deduplicated_df = append_deduplicated_posts(
            posts_df, str(tmp_path / "out"), lateness="1 day"
        )
    assert sorted(row.post_id for row in deduplicated_df.collect()) == [1, 2, 3, 4, 5]


def test_saved_model_is_reused_for_later_batches(spark, tmp_path):
    def write_and_score_batch(first_id, outcomes):
        rows = [
            (first_id + i, 1, 90 + 20 * i, 70, 20, 80, 30.0, 0.5, 40, outcome)
            for i, outcome in enumerate(outcomes)
        ]
        data_dir = write_table(
            tmp_path,
            "screenings",
            f"{streams.SCREENING_SCHEMA}, outcome int",
            rows,
            part=f"from-{first_id}",
        )
        return sorted(
            streams.stream_screening_scores(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        )

    first_run = write_and_score_batch(0, [0, 0, 1, 1])
    assert [row.predicted for row in first_run] == [0, 0, 1, 1]
    assert [row[1:] for row in write_and_score_batch(10, [1, 1, 0, 0])] == [
        row[1:] for row in first_run
    ] * 2
