"""Deduplication retains nearly as many keys as there are rows, so no single task should hold them all."""

from fitloom.operators.frames.rows import drop_duplicates, with_duplicate_flags
from fitloom.runtime import local_table
from tests.support import get_executed_plan


def test_rows_are_repartitioned_and_retained_keys_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("fitloom.operators.frames.rows.COMPARED_ROWS", 2)
    records_df = local_table(
        spark, [(1, "a"), (2, "a"), (3, None), (4, None)], "key bigint, name string"
    )
    flagged_df = with_duplicate_flags(records_df, "key", {"is_repeat": (None, "first")})
    deduplicated_df = drop_duplicates(records_df, "key")
    assert "Broadcast" not in get_executed_plan(flagged_df) + get_executed_plan(
        deduplicated_df
    )
    assert "REPARTITION_BY_NUM" in get_executed_plan(
        flagged_df
    ) and "REPARTITION_BY_NUM" in get_executed_plan(deduplicated_df)
    assert [row.is_repeat for row in sorted(flagged_df.collect())] == [
        False,
        True,
        False,
        True,
    ]
    assert sorted(row.key for row in deduplicated_df.collect()) == [1, 3]
