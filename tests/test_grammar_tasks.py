"""Tests for partitioning in the rule-based tagger, using synthetic sentences."""

from pyspark.sql import functions as F

from fitloom.operators.text import grammar
from fitloom.runtime import local_table
from tests.support import get_executed_plan


def test_tagger_limits_text_sorted_per_task(spark, monkeypatch):
    reviews_df = local_table(
        spark, [(i, "We met Ann Lee. " * 5) for i in range(200)], "id int, text string"
    )
    lexicon_df = local_table(
        spark, [("met", "v", "meet")], "word string, word_class string, lemma string"
    )
    monkeypatch.setattr(grammar, "TASK_TEXT_BYTES", 1_000)
    tagged_df = grammar.with_entities(
        grammar.tag_tokens(reviews_df, "id", "text", lexicon_df), "id"
    )
    assert get_executed_plan(tagged_df).count("Exchange hashpartitioning") == 1
    actual = tagged_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert actual.task.value_counts().max() < len(actual) / 10
    assert actual.entity.dropna().tolist() == ["Ann Lee"] * 1_000
