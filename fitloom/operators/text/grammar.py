"""Rule-based part-of-speech tagging, named entity recognition and triple extraction for English.

Uses the Penn Treebank tag set. No trained parser is required: tags come from lexicon joins, and sentence structure from
window functions over each sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.functions.parsing import matches
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.rows import top_per_group
from fitloom.runtime import local_table, materialize, task_count

# Closed-class English words, keyed by part-of-speech tag.
FUNCTION_WORDS = {
    "CC": "and but nor or",
    "CD": "one two three four five six seven eight nine ten",
    "DT": "a all an any both each every no some that the these this those",
    "IN": (
        "about after against although at because before between by for from if in into near of on over than through "
        "under while with"
    ),
    "MD": "can could may might must shall should will would ca wo sha 'll 'd",
    "PRP": "he him i it me she them they us we you",
    "PRP$": "her his its my our their your",
    "RB": "also never not n't quite so too very",
    "TO": "to",
    "VB": "be",
    "VBD": "did had was were",
    "VBG": "being",
    "VBN": "been",
    "VBP": "am are do have 'm 're 've",
    "VBZ": "does has is 's",
    "WDT": "which",
    "WP": "what who whom",
    "WRB": "how when where why",
}
PARTICIPLE_AUXILIARIES = (
    "am are be been being had has have is was were 'm 're 's 've".split()
)
# After these words, 's is tagged as a contracted verb. Otherwise it is treated as a possessive.
BEFORE_CONTRACTED_VERB = "he she it that there here what who where how".split()

TASK_TEXT_BYTES = 4 << 20
"""Approximate maximum text size per task. Each task sorts its tokens, which take about 40x the space of the text."""

_SUFFIX_LENGTH = 3
_MIN_WORDS_PER_SUFFIX = 5


def _lexicon_tag() -> Column:
    """Derive a word's tag from its `word_class` and, if the word differs from its `lemma`, its suffix."""
    word = F.col("word")
    word_class = F.col("word_class")
    is_inflected = word != F.col("lemma")
    verb_form = (
        F.when(word.endswith("ing"), "VBG")
        .when(word.endswith("s"), "VBZ")
        .otherwise("VBD")
    )
    return (
        F.when(word_class == "n", F.when(is_inflected, "NNS").otherwise("NN"))
        .when(word_class == "v", F.when(is_inflected, verb_form).otherwise("VBP"))
        .when(
            word_class == "a",
            F.when(is_inflected & word.endswith("st"), "JJS")
            .when(is_inflected, "JJR")
            .otherwise("JJ"),
        )
        .when(word_class == "r", "RB")
    )


def _normalised_word() -> Column:
    return F.translate(F.lower("token"), "’", "'")


def _word_suffix() -> Column:
    return F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending")


def _build_tag_lookups(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables for each word's tag (`known`) and, as a fallback, each suffix's most common tag (`usual`)."""
    closed = [
        (word, tag) for tag, words in FUNCTION_WORDS.items() for word in words.split()
    ]
    open_class = lexicon.filter(~F.col("word").isin([word for word, _ in closed]))
    by_word = open_class.select("word", _lexicon_tag().alias("known")).dropna()
    tag_counts = by_word.groupBy(_word_suffix(), F.col("known").alias("usual")).count()
    tag_counts = tag_counts.filter(F.col("count") >= _MIN_WORDS_PER_SUFFIX)
    by_suffix = top_per_group(
        tag_counts, ["ending"], [F.desc("count"), "usual"], 1
    ).select("ending", "usual")
    return by_word.union(
        local_table(lexicon.sparkSession, closed, "word string, known string")
    ), materialize(by_suffix)


def tag_tokens(
    df: DataFrame, key: str, text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Tag each token with its part of speech, returning (key, sentence_no, token_no, token, tag)."""
    sentences = df.select(
        key, F.posexplode(text.sentences(text_column)).alias("sentence_no", "sentence")
    )
    token_columns = F.posexplode(text.treebank_tokens("sentence")).alias(
        "token_no", "token"
    )
    text_bytes = df.agg(F.zeroifnull(F.sum(F.octet_length(text_column)))).first()[0]
    num_partitions = task_count(
        df.sparkSession, text_bytes, TASK_TEXT_BYTES / 32, TASK_TEXT_BYTES
    )
    tokens = sentences.repartition(num_partitions, key, "sentence_no").select(
        key, "sentence_no", token_columns
    )
    word_tags, suffix_tags = _build_tag_lookups(lexicon)
    words = lookup_join(
        tokens.withColumn("word", _normalised_word()), word_tags, ["word"]
    )
    joined = lookup_join(words.select("*", _word_suffix()), suffix_tags, ["ending"])

    token = F.col("token")
    is_unknown = F.col("known").isNull()
    could_be_name = F.when(
        F.col("token_no") > 0, is_unknown | F.col("known").startswith("NN")
    ).otherwise(is_unknown)
    lexical_tag = (
        F.when(token.isin(".", "!", "?"), ".")
        .when(token == ",", ",")
        .when(token.isin(":", ";"), ":")
        .when(is_unknown & ~matches(token, text.WORD), "SYM")
        .when(matches(token, r"\p{N}+"), "CD")
        .when(token.rlike(r"^\p{Lu}\p{Ll}") & could_be_name, "NNP")
        .otherwise(
            F.coalesce(
                "known",
                "usual",
                F.when(token.rlike(r"\p{IsLatin}"), "NN").otherwise("FW"),
            )
        )
    )

    sentence_window = Window.partitionBy(key, "sentence_no").orderBy("token_no")
    tag = F.col("tag")
    last_non_adverb = F.last(
        F.when(tag != "RB", F.struct("word", "tag")), ignorenulls=True
    )
    previous = last_non_adverb.over(
        sentence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    contextual_tag = (
        F.when(
            previous["tag"].isin("DT", "PRP$")
            & (previous["word"] != "that")
            & (tag == "VBP"),
            "NN",
        )
        .when(
            (
                previous["tag"].isin("TO", "MD")
                | previous["word"].isin("do", "does", "did")
            )
            & (tag == "VBP"),
            "VB",
        )
        .when(previous["word"].isin(PARTICIPLE_AUXILIARIES) & (tag == "VBD"), "VBN")
        .when(
            (F.col("word") == "'s")
            & ~F.lag("word").over(sentence_window).isin(BEFORE_CONTRACTED_VERB),
            "POS",
        )
        .otherwise(tag)
    )
    return joined.withColumn("tag", lexical_tag).select(
        key, "sentence_no", "token_no", "token", contextual_tag.alias("tag")
    )


def with_entities(tagged: DataFrame, key: str) -> DataFrame:
    """Group consecutive proper nouns into entities, numbered per sentence, with the full name on the first token."""
    window = Window.partitionBy(key, "sentence_no").orderBy("token_no")
    is_name = F.col("tag") == "NNP"
    flagged = tagged.withColumn(
        "starts", is_name & ~F.lag(is_name, 1, False).over(window)
    )
    numbered = flagged.withColumn(
        "entity_no", F.when(is_name, F.count_if("starts").over(window) - 1).cast("int")
    )
    entity_window = Window.partitionBy(key, "sentence_no", "entity_no").orderBy(
        "token_no"
    )
    entity_frame = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entity_tokens = F.collect_list(F.when(is_name, F.col("token"))).over(entity_frame)
    return numbered.withColumn(
        "entity", F.when(F.col("starts"), F.array_join(entity_tokens, " "))
    ).drop("starts")


def extract_triples(tagged: DataFrame, key: str) -> DataFrame:
    """Extract the `subject`, `predicate` and `object` of each sentence's first clause. Missing parts are null.

    The subject is the first non-possessive noun or pronoun outside a prepositional phrase. The predicate is the
    last verb of the following verb group, so "didn't change" yields "change" and sets `negated`. The object is the
    next noun or pronoun in the clause, falling back to the next adjective.
    """
    window = Window.partitionBy(key, "sentence_no")
    position = F.col("token_no")
    tag = F.col("tag")
    is_nominal = (tag.startswith("NN") | (tag == "PRP")) & ~F.col("is_owner")
    is_verb = tag.startswith("VB")

    def first_index(condition: Column) -> Column:
        return F.min(F.when(condition, position)).over(window)

    def is_before(end_column: str) -> Column:
        return F.col(end_column).isNull() | (position < F.col(end_column))

    is_preposition = tag.isin("IN", "TO") & ~F.lower("token").isin(
        "because", "if", "although", "while"
    )
    is_phrase_open = F.last(
        F.when(is_preposition, True).when(is_nominal | (tag == ","), False),
        ignorenulls=True,
    )
    in_phrase = is_phrase_open.over(
        window.orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    )
    annotated = (
        tagged.withColumn(
            "is_owner", F.lead(tag == "POS", 1, False).over(window.orderBy(position))
        )
        .withColumn("in_phrase", F.coalesce(in_phrase, F.lit(False)))
        .withColumn("subject_at", first_index(is_nominal & ~F.col("in_phrase")))
        .withColumn(
            "group_start", first_index(is_verb & (position > F.col("subject_at")))
        )
        .withColumn(
            "group_end",
            first_index(
                (position > F.col("group_start")) & ~is_verb & ~tag.isin("RB", "TO")
            ),
        )
        .withColumn(
            "clause_end",
            first_index(
                (position >= F.col("group_end"))
                & (is_verb | tag.isin(",", ":", "CC", "WRB"))
            ),
        )
    )

    def first_token(condition: Column) -> Column:
        return F.min_by("token", F.when(condition, position))

    in_verb_group = (
        (position > F.col("subject_at"))
        & F.col("group_start").isNotNull()
        & is_before("group_end")
    )
    in_complement = (position >= F.col("group_end")) & is_before("clause_end")
    return annotated.groupBy(key, "sentence_no").agg(
        first_token(position == F.col("subject_at")).alias("subject"),
        F.max_by("token", F.when(in_verb_group & is_verb, position)).alias("predicate"),
        F.coalesce(
            *[
                first_token(in_complement & cond)
                for cond in (is_nominal, tag.startswith("JJ"))
            ]
        ).alias("object"),
        (
            F.count_if(in_verb_group & _normalised_word().isin("not", "n't", "never"))
            > 0
        ).alias("negated"),
    )
