"""Tests for term weighting with a vocabulary that is too large to broadcast. The documents are synthetic."""

from fitloom.operators.frames import joins
from fitloom.plans.catalog import sql_equivalents
from fitloom.plans.words import document_tfidf
from tests.support import assert_same_table, run_sql, write_table


def test_only_rare_terms_use_shuffle_join(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, f"the old kiln and the pond{doc_id % 2} word{doc_id}")
        for doc_id in range(60)
    ]
    input_dir = write_table(
        tmp_path,
        "documents",
        "doc_id bigint, text string",
        [*rows, (60, None), (61, "")],
    )
    shuffled_row_counts = []
    original_join = joins.salted_join

    def salted_join_spy(left, *args, **kwargs):
        shuffled_row_counts.append(left.count())
        return original_join(left, *args, **kwargs)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    assert_same_table(
        document_tfidf(spark, input_dir).toArrow(),
        run_sql(input_dir, sql_equivalents()["document_tfidf"]),
    )
    assert shuffled_row_counts == [60]
