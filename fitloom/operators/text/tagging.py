"""A sequence tagger that learns part-of-speech or named-entity tags from labelled token sequences.

The model is an averaged perceptron with Viterbi decoding. In each pass, every block of sequences trains a local copy of
the weights it uses, and the updates are averaged per attribute (McDonald, Hall and Mann 2010). Attributes are computed
once per distinct token, and each has its own row of weights, with no limit on the number of attributes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column, index_range
from fitloom.operators.frames.joins import lookup_join
from fitloom.operators.frames.ordering import with_row_index
from fitloom.operators.linalg.blocks import Block, Blocks, pack, to_numpy, unpack
from fitloom.operators.linalg.factors import Factors
from fitloom.operators.text import perceptron
from fitloom.operators.validation.examples import class_index
from fitloom.runtime import MaterializedStep, local_table, materialize

# The Penn Treebank's tags for words, followed by those for punctuation.
TREEBANK_TAGS = (
    "CC CD DT EX FW IN JJ JJR JJS LS MD NN NNS NNP NNPS PDT POS PRP PRP$ RB RBR RBS RP SYM TO UH "
    "VB VBD VBG VBN VBP VBZ WDT WP WP$ WRB # $ . , : ( ) -LRB- -RRB- `` ''"
).split()
SENTENCE_ENDS = (".", "!", "?")
OUTSIDE_TAG = "O"

_BLOCK_TOKENS = 200_000
_TRANSITION_SCHEMA = "tags array<string>, transitions array<array<double>>"


def entity_tags(entity_types: Sequence[str]) -> list[str]:
    """Return the BIO tag set: the outside tag, plus a B- and an I- tag for each entity type."""
    return [
        OUTSIDE_TAG,
        *(f"{prefix}-{entity_type}" for entity_type in entity_types for prefix in "BI"),
    ]


def continues_entity_properly(previous: str | None, tag: str) -> bool:
    """Check that a BIO transition is valid: an I- tag must follow a B- or I- tag of the same entity type."""
    return not tag.startswith("I-") or previous in (tag, f"B-{tag[2:]}")


def with_attributes(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the `attributes` of each `token`: its lowercase form, suffixes, word shape and lexicon entry."""
    word, shape = F.col("word"), F.col("token")
    for char_class, symbol in (
        (r"[\p{L}&&\P{Lu}]", "x"),
        (r"\p{Lu}", "X"),
        (r"\p{N}", "9"),
    ):
        shape = F.regexp_replace(shape, f"{char_class}+", symbol)
    label = F.concat_ws(
        "-",
        F.coalesce("word_class", F.lit("other")),
        F.when(word != F.col("lemma"), "inflected"),
    )
    entry = F.coalesce("entry", F.lit("unlisted"))
    shape = F.left(shape, F.lit(4))
    features = {
        "word": word,
        "shape": shape,
        "entry": entry,
        "entry and shape": F.concat_ws(" ", entry, shape),
        "entry and ending": F.concat_ws(" ", entry, F.right(word, F.lit(2))),
        **{f"last {length}": F.right(word, F.lit(length)) for length in (1, 2, 3)},
    }
    attributes = F.array(
        *[F.concat(F.lit(f"{name}: "), value) for name, value in features.items()]
    )
    entries = lexicon.groupBy("word").agg(
        F.concat_ws(" ", F.sort_array(F.collect_set(label))).alias("entry")
    )
    joined = lookup_join(tokens.withColumn("word", F.lower("token")), entries, ["word"])
    return joined.select(*tokens.columns, attributes.alias("attributes"))


@dataclass(frozen=True, eq=False)
class Tagger:
    """A trained tagger. `weights` has (attribute, weights), ordered by window position, then tag; see `perceptron`."""

    tags: Sequence[str]
    transitions: np.ndarray
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        lexicon: DataFrame,
        valid_tags: Sequence[str] = TREEBANK_TAGS,
        may_follow: Callable[[str | None, str], bool] = lambda previous, tag: True,
        passes: int = 10,
        margin: float = 30.0,
    ) -> Tagger:
        """Train on rows with a unique `id`, `tokens` and their `tags`.

        Rows whose arrays differ in length are skipped. Tokens with a null or invalid tag are used only as context.
        If the data has no valid tags, the model predicts null for every token.
        """
        valid_rows = materialize(
            labelled.filter(F.array_size("tokens") == F.array_size("tags"))
        )
        seen_tags = (
            valid_rows.select(F.explode("tags").alias("tag"))
            .filter(F.col("tag").isin(*valid_tags))
            .distinct()
        )
        tags = sorted(row.tag for row in seen_tags.collect())
        if not tags:
            empty_weights = local_table(
                labelled.sparkSession, [], "attribute string, weights array<float>"
            )
            return cls(tags, np.zeros((1, 0)), empty_weights)

        gold = F.transform(
            "tags",
            lambda tag: F.coalesce(class_index(tag, tags), F.lit(perceptron.UNKNOWN)),
        )
        blocks, vocabulary, vocab_size = _build_sequence_blocks(
            valid_rows.select("id", "tokens", gold.alias("gold")), lexicon
        )
        allowed = [
            [may_follow(previous, tag) for tag in tags] for previous in (*tags, None)
        ]
        transitions = np.where(allowed, 0.0, -np.inf)
        summed_transitions = 0.0
        size = perceptron.WINDOW * len(tags)
        with blocks:
            # Each attribute's row holds its current weights, followed by the running sum of their per-pass means.
            state = Factors.start(
                blocks,
                vocab_size,
                2 * size,
                lambda ids: np.zeros((len(ids), 2 * size), "f4"),
            )
            for epoch in range(passes):
                updated, (delta, mean_delta, num_blocks) = state.sweep(
                    partial(_train_on_block, transitions, margin, epoch),
                    _average_block_updates,
                )
                state.discard()
                state = updated
                summed_transitions += transitions + mean_delta / num_blocks
                transitions = transitions + delta / num_blocks
            averaged = state.map(lambda rows: rows[:, size:] / passes).to_rows()
        weights = vocabulary.join(averaged, "column").select(
            "attribute", F.col("factors").cast("array<float>")
        )
        return cls(
            tags,
            summed_transitions / passes,
            materialize(weights.toDF("attribute", "weights")),
        )

    def with_tags(
        self,
        df: DataFrame,
        key: str,
        tokens: str,
        lexicon: DataFrame,
        name: str = "tags",
    ) -> DataFrame:
        """Add a predicted tag for each of a row's `tokens`, or null for a null array. `key` must be a unique integer.

        Predictions depend only on the tokens, so identical sequences get identical tags.
        """
        null_tags = F.transform(tokens, lambda _: F.lit(None).cast("string"))
        sequences = df.filter(F.size(tokens) > 0).select(
            key, tokens, F.array().cast("array<int>")
        )
        if not self.tags or sequences.isEmpty():
            return df.withColumn(name, null_tags)

        blocks, vocabulary, vocab_size = _build_sequence_blocks(
            sequences.toDF("id", "tokens", "gold"), lexicon
        )
        size = perceptron.WINDOW * len(self.tags)
        transitions = self.transitions
        weights_or_zeros = F.coalesce(
            "weights", F.array_repeat(F.lit(0).cast("float"), size)
        ).alias("factors")

        def decode_block(block: Block, weights: np.ndarray) -> Block:
            tag_ids = perceptron.decode(transitions, block, weights)
            return {"id": block["id"], "numbers": np.split(tag_ids, block["ends"][:-1])}

        with blocks:
            weight_rows = vocabulary.join(self.weights, "attribute", "left").select(
                "column", weights_or_zeros
            )
            decoded = Factors.of_rows(blocks, weight_rows, vocab_size, size).project(
                decode_block
            )
        with decoded:
            predictions = decoded.to_rows(
                lambda block: [block], "id bigint, numbers array<int>"
            )
        tag_names = predictions.select(
            "id", F.transform("numbers", lambda tag_id: F.lit(list(self.tags))[tag_id])
        )
        joined = df.drop(name).join(
            tag_names.toDF(key, name).hint("merge"), key, "left"
        )
        return joined.withColumn(name, F.coalesce(name, null_tags))

    def save(self, folder: str) -> None:
        """Write the model as two Parquet tables, overwriting any existing model in `folder`."""
        transitions_df = local_table(
            self.weights.sparkSession,
            [(list(self.tags), self.transitions.tolist())],
            _TRANSITION_SCHEMA,
        )
        transitions_df.write.parquet(f"{folder}/transitions", "overwrite")
        self.weights.write.parquet(f"{folder}/weights", "overwrite")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Tagger:
        """Load a model written by `save`."""
        tags, transitions = (
            spark.read.schema(_TRANSITION_SCHEMA)
            .parquet(f"{folder}/transitions")
            .first()
        )
        return cls(tags, np.array(transitions), spark.read.parquet(f"{folder}/weights"))


def _build_sequence_blocks(
    sequences: DataFrame, lexicon: DataFrame
) -> tuple[Blocks, DataFrame, int]:
    """Pack (id, tokens, gold) rows into blocks; return the blocks, the (attribute, column) vocabulary and its size.

    Sequences are never split across blocks. Each block looks up a distinct token only once, however often it occurs.
    """
    sequences = materialize(sequences.filter(F.size("tokens") > 0))
    block_rows = max(
        int(_BLOCK_TOKENS / sequences.agg(F.avg(F.size("tokens"))).first()[0]), 1
    )
    with Blocks.of(
        sequences, min_rows=1_000, block_rows=block_rows, convert=_to_block
    ) as blocks:
        requests = blocks.to_rows(
            _spelling_lookup_requests, "part int, block bigint, place int, token string"
        )
        token_counts = materialize(requests.groupBy("token").count())
        exploded = materialize(with_attributes(token_counts, lexicon)).withColumn(
            "attribute", F.explode("attributes")
        )
        vocabulary = materialize(
            with_row_index(
                exploded.select("attribute").distinct(), ["attribute"], name="column"
            )
        )
        columns = F.sort_array(F.collect_list(F.col("column").cast("int"))).alias(
            "columns"
        )
        encoded = materialize(
            lookup_join(exploded, vocabulary, ["attribute"])
            .groupBy("token", "count")
            .agg(columns)
        )

        responses = lookup_join(requests, encoded, ["token"], frequency="count").drop(
            "token", "count"
        )
        left, right = (
            df.repartitionById(blocks.tasks, "part").groupBy("part")
            for df in (blocks.frame, responses)
        )
        featurized = MaterializedStep(
            left.cogroup(right).applyInArrow(_with_attribute_columns, "payload binary")
        ).frame
    return replace(blocks, frame=featurized.persist()), vocabulary, vocabulary.count()


def _to_block(rows: pa.Table) -> Block:
    """Convert rows to a block, dictionary-encoding each token as an index into the block's distinct `spellings`."""
    tokens = rows["tokens"].combine_chunks().flatten().fill_null("")
    gold = rows["gold"].combine_chunks().flatten()
    ends = to_numpy(pc.list_value_length(rows["tokens"])).cumsum()
    encoded = tokens.dictionary_encode()
    is_sentence_end = to_numpy(pc.is_in(tokens, pa.array(SENTENCE_ENDS, tokens.type)))
    return {
        "id": to_numpy(rows["id"]),
        "ends": ends,
        "sentences": np.union1d(
            np.flatnonzero(is_sentence_end) + 1, np.append(0, ends)
        ),
        "spellings": to_numpy(encoded.dictionary),
        "places": to_numpy(encoded.indices),
        "gold": to_numpy(gold),
    }


def _spelling_lookup_requests(block: Block) -> list[Block]:
    count = len(block["spellings"])
    block_keys = {
        "part": np.full(count, TaskContext.get().partitionId()),
        "block": np.full(count, block["id"][0]),
    }
    return [block_keys | {"place": np.arange(count), "token": block["spellings"]}]


def _with_attribute_columns(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Replace the dictionary-encoded tokens in one partition's blocks with their attribute indices (`columns`)."""
    payloads = []
    for block in map(unpack, blocks["payload"]):
        lookup = answers.filter(to_numpy(answers["block"]) == block["id"][0]).sort_by(
            "place"
        )
        block["columns"] = (
            to_numpy(lookup["columns"]).take(block.pop("places"), axis=0).ravel()
        )
        del block["spellings"]
        payloads.append(pack(block))
    return pa.table({"payload": pa.array(payloads, pa.binary())})


def _train_on_block(
    transitions: np.ndarray, margin: float, seed: int, block: Block, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    return perceptron.train_pass(
        block, np.hsplit(rows, 2)[0], transitions, margin, seed
    )


def _average_block_updates(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Update each attribute's weights with the mean update from the blocks that use it."""
    (weights, weight_sums), (delta, mean_delta), num_blocks = (
        np.hsplit(rows, 2),
        np.hsplit(sums[:, :-1], 2),
        sums[:, -1:],
    )
    return np.hstack(
        [weights + delta / num_blocks, weight_sums + weights + mean_delta / num_blocks]
    )


def word_class(tag: Column) -> Column:
    """Map a Treebank tag to a lexicon word class: 'a' (adjective), 'r' (adverb), 'v' (verb), otherwise 'n'."""
    initial = F.left(tag, F.lit(1))
    return (
        F.when(initial == "J", "a")
        .when(initial == "R", "r")
        .when(initial == "V", "v")
        .otherwise("n")
    )


def extract_entities(tokens: ColumnLike, tags: ColumnLike) -> Column:
    """Extract BIO-tagged entities (see `entity_tags`) as an array of (token_no, token_count, entity, entity_type)."""

    def type_at(index: Column) -> Column:
        return F.nullif(
            F.regexp_extract(F.get(tags, index), "^[BI]-(.+)", 1), F.lit("")
        )

    def is_continuation(index: Column) -> Column:
        return F.coalesce(
            F.get(tags, index) == F.concat(F.lit("I-"), type_at(index - 1)),
            F.lit(False),
        )

    def build_entity(start: Column, end: Column) -> Column:
        text = F.array_join(F.slice(tokens, start + 1, end - start + 1), " ")
        fields = {
            "token_no": start,
            "token_count": end - start + 1,
            "entity": text,
            "entity_type": type_at(start),
        }
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    indices = F.filter(
        index_range(F.array_size(column(tags))), lambda i: type_at(i).isNotNull()
    )
    starts = F.filter(indices, lambda i: ~is_continuation(i))
    ends = F.filter(indices, lambda i: ~is_continuation(i + 1))
    return F.zip_with(starts, ends, build_entity)
