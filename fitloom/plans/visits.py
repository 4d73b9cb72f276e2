"""POS tagging, lemmatization, NER and triple extraction on `visit_reviews`, trained on the manually annotated reviews.

A fifth of the reviews is held out as a test set, with their annotations as gold labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.functions.scalars import safe_divide
from fitloom.operators.frames.sets import union_by_name
from fitloom.operators.text import grammar, tagging
from fitloom.operators.text.lexicon import lemmatize_by_class
from fitloom.operators.text.tagging import Tagger
from fitloom.operators.validation.examples import last_digit_below
from fitloom.operators.validation.metrics import class_report, confusion_matrix
from fitloom.plans.catalog import job
from fitloom.runtime import materialize, repartition_small_scan
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

ENTITY_TYPES = ("PERSON", "LOCATION", "ORGANIZATION")
ANNOTATED_CLITICS = "n't|'s"
"""The clitics that are separate tokens in the annotated reviews."""


def _is_test() -> Column:
    return last_digit_below("review_id", 2)


def _read_reviews_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the reviews with an added `tokens` column, and the lexicon."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "visit_reviews"), "review_id"
    )
    tokens = text.treebank_tokens("review", ANNOTATED_CLITICS)
    return materialize(reviews.withColumn("tokens", tokens)), read_table(
        spark, data_dir, "lexicon"
    )


def _training_sequences(reviews: DataFrame, label_col: str) -> DataFrame:
    return (
        reviews.filter(~_is_test())
        .select("review_id", "hand_tokens", label_col)
        .toDF("id", "tokens", "tags")
    )


def _explode_tokens(reviews: DataFrame, tokens_col: str, tags_col: str) -> DataFrame:
    """Return one (review_id, place, token, tag) row per token."""
    exploded = reviews.select(
        "review_id", F.posexplode(F.arrays_zip(tokens_col, tags_col))
    )
    return exploded.select("review_id", "pos", "col.*").toDF(
        "review_id", "place", "token", "tag"
    )


@job
def visit_class_lemmas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Lemmatize each word according to its predicted part of speech."""
    reviews, lexicon = _read_reviews_and_lexicon(spark, data_dir)
    tagger = Tagger.fit(_training_sequences(reviews, "hand_tags"), lexicon)
    tagger.save(Outputs(spark, output_dir).path("word_class_tagger"))
    tagged = tagger.with_tags(
        reviews.select("review_id", "tokens"), "review_id", "tokens", lexicon
    )
    with_classes = tagged.withColumn(
        "word_classes", F.transform("tags", tagging.word_class)
    )
    lemmas = lemmatize_by_class(
        with_classes, "review_id", "tokens", "word_classes", lexicon
    )
    return lemmas.select(
        "review_id", "word_classes", F.array_join("lemmas", " ").alias("lemmatized")
    )


@job
def visit_tagger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-tag precision and recall of the trained and rule-based taggers on the held-out reviews.

    A gold token that a tagger tokenizes differently counts as a tagging error.
    """
    reviews, lexicon = _read_reviews_and_lexicon(spark, data_dir)
    test_df = reviews.filter(_is_test()).dropna(subset="hand_tags")
    tagged = Tagger.fit(_training_sequences(reviews, "hand_tags"), lexicon).with_tags(
        test_df, "review_id", "tokens", lexicon
    )
    position = (
        F.row_number().over(
            Window.partitionBy("review_id").orderBy("sentence_no", "token_no")
        )
        - 1
    )
    predictions_by_tagger = {
        "trained": _explode_tokens(tagged, "tokens", "tags"),
        "rules": grammar.tag_tokens(test_df, "review_id", "review", lexicon).withColumn(
            "place", position
        ),
    }
    gold = (
        _explode_tokens(test_df, "hand_tokens", "hand_tags")
        .dropna()
        .withColumnRenamed("tag", "hand_tag")
    )
    comparisons = [
        gold.join(predictions, ["review_id", "place", "token"], "left").withColumn(
            "tagger", F.lit(name)
        )
        for name, predictions in predictions_by_tagger.items()
    ]
    confusion = confusion_matrix(
        union_by_name(*comparisons).fillna({"tag": "none"}),
        "hand_tag",
        "tag",
        ["tagger"],
    )
    return class_report(materialize(confusion), ["tagger"])


@job
def visit_named_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract person, location and organization entities from each review, and report held-out precision and recall."""
    (reviews, lexicon), outputs = _read_reviews_and_lexicon(spark, data_dir), Outputs(
        spark, output_dir
    )
    train_df = _training_sequences(reviews, "hand_entities")
    tags = tagging.entity_tags(ENTITY_TYPES)
    tagger = Tagger.fit(train_df, lexicon, tags, tagging.continues_entity_properly)
    tagger.save(outputs.path("entity_tagger"))
    tagged = tagger.with_tags(
        reviews.select("review_id", "tokens"), "review_id", "tokens", lexicon
    )
    entities = materialize(
        tagged.select("review_id", F.inline(tagging.extract_entities("tokens", "tags")))
    )

    test_df = reviews.filter(_is_test()).dropna(subset="hand_entities")
    gold = test_df.select(
        "review_id", F.inline(tagging.extract_entities("hand_tokens", "hand_entities"))
    )
    predictions = entities.join(test_df, "review_id", "left_semi").withColumn(
        "found", F.lit(1)
    )
    joined = predictions.join(
        gold.withColumn("marked", F.lit(1)), entities.columns, "outer"
    )
    tp = F.count(F.col("found") * F.col("marked"))
    metrics = [
        safe_divide(tp, F.count(col)).alias(name)
        for name, col in (("precision", "found"), ("recall", "marked"))
    ]
    outputs.reports(
        held_out=joined.groupBy("entity_type").agg(
            F.count("marked").alias("support"), *metrics
        )
    )
    return entities


@job
def visit_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract subject-predicate-object triples from each sentence using the trained tagger's POS tags."""
    reviews, lexicon = _read_reviews_and_lexicon(spark, data_dir)
    tagger = Tagger.fit(_training_sequences(reviews, "hand_tags"), lexicon)
    tagged = tagger.with_tags(
        reviews.select("review_id", "tokens"), "review_id", "tokens", lexicon
    )
    window = Window.partitionBy("review_id").orderBy("place")
    is_end = F.col("token").isin(*tagging.SENTENCE_ENDS)
    with_starts = _explode_tokens(tagged, "tokens", "tags").withColumn(
        "opens", ~is_end & F.lag(is_end).over(window)
    )
    index_cols = {
        "sentence_no": F.count_if("opens").over(window).cast("int"),
        "token_no": F.col("place"),
    }
    return grammar.extract_triples(with_starts.withColumns(index_cols), "review_id")
