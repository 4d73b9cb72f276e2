"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long strings that mix character classes, assigned values, passwords in URLs,
and entire private keys. Most are harmless, such as checksums, identifiers and placeholders. A forest trained on
labelled findings classifies them by length, character transitions, dictionary coverage, path and nearby cue words,
which are learnt from the same labels. Candidate extraction, features, inference and redaction all use built-in column
functions, so the texts stay in the JVM and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column, let
from fitloom.llm.sampling import bounded_sample
from fitloom.operators.frames.rows import top_per_group
from fitloom.runtime import materialize, scratch_folder

MASK = "[REDACTED]"
CONTEXT_CHARS = 48
MAX_DICTIONARY_WORDS = 20_000
CUES_PER_SIDE = 48

_KEY_CHARACTER = r"[\w+/-]"
_QUOTES = "\"'`"
_MIXED_STRING = (
    rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{16}})(?={_KEY_CHARACTER}*?(?:\d|[a-z][A-Z]))"
    rf"{_KEY_CHARACTER}++={{0,2}}(?!\w)"
)

# A match may start with a prefix that is excluded from the candidate: a key header, a username, or spaces and a quote.
_PRIVATE_KEY_PREFIX = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,20}-----\s*+"
_URL_USER_PREFIX = r"//[^\s/:]*+:"
_VALUE_PREFIX = r"[=>]?+\h*+"
_CANDIDATE_PREFIX = (
    rf"^(?:{_PRIVATE_KEY_PREFIX}|{_URL_USER_PREFIX}|{_VALUE_PREFIX}[{_QUOTES}]?)"
)

# After a credential-like name, match the entire value regardless of its characters. After other names, stop early so
# that a match on a harmless command or URL cannot hide an embedded credential.
_AFTER_CREDENTIAL_NAME = rf"(?<=(?i:pass|pwd|secret|token|key|credential)[\w-]{{0,24}}[{_QUOTES}\]]{{0,2}}\h{{0,64}}.)"
_QUOTED_VALUE = "|".join(
    rf"{quote}(?:[^{quote}\\\n]|\\.){{4,}}+(?={quote})" for quote in _QUOTES
)
_QUOTED_VALUE += rf"|[{_QUOTES}]?+[^\s{_QUOTES}]{{4}}(?:\S*[^\s,;{_QUOTES}])?"
_OTHER_VALUE = (
    rf"[{_QUOTES}](?:(?!://)[^\s={_QUOTES}]){{8,}}+={{0,2}}(?=[{_QUOTES}])"
    rf"|[{_QUOTES}]?+(?:{_MIXED_STRING}|[^\s{_QUOTES},;:=@/()\[\]]{{8,}}+(?!://))"
)
CANDIDATE_PATTERN = (
    rf"(?<=[=:])(?:{_URL_USER_PREFIX}[^\s/]+(?=@)"
    rf"|{_AFTER_CREDENTIAL_NAME}{_VALUE_PREFIX}(?:{_QUOTED_VALUE})|{_VALUE_PREFIX}(?:{_OTHER_VALUE}))"
    rf"|{_PRIVATE_KEY_PREFIX}(?:(?:\s*+(?:[^\s-]++|-(?!----)))++(?=\s*+-----END)|(?:(?:\R\h*+)?+[\w+/=\\]++)++)"
    rf"|{_MIXED_STRING}"
)

Cues = Mapping[str, Sequence[str]]
"""Words that are evidence for or against a secret, keyed by source and polarity, e.g. `path_for` or `name_against`."""

Node = tuple[int, float, int, int]
"""(feature, threshold, left, right); values <= threshold go left. A leaf is (0, prediction, own index, own index)."""


def common_words(documents: DataFrame, max_words: int = 2_000) -> list[str]:
    """Return the most frequent words of 3 to 12 ASCII letters, lowercased, counted over every `text` in full."""
    words = documents.select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), 0)).alias("word")
    )
    counts = (
        words.filter(F.octet_length("word") <= 12)
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(max_words).collect()
    ]


def find_candidates(documents: DataFrame, path: str = "path") -> DataFrame:
    """Return (doc_id, path, start, candidate, before, after) per candidate. Add `is_secret` to get labelled findings.

    `start` is a zero-based character offset. Texts are never truncated. Null texts, empty texts and empty input yield
    no candidates. Duplicate rows are reported once, and columns other than doc_id, text and `path` are ignored.
    """
    matched = documents.select("doc_id", F.col(path).alias("path"), "text").filter(
        F.col("text").rlike(CANDIDATE_PATTERN)
    )
    exploded = matched.select(
        "doc_id",
        "path",
        F.xxhash64("text").alias("version"),
        F.posexplode(_extract_candidates("text")),
    )
    candidates = (
        exploded.select("doc_id", "path", "version", "pos", "col.*")
        .withColumn("gap", F.length("gap"))
        .distinct()
    )
    document_window = Window.partitionBy("doc_id", "path", "version").orderBy("pos")
    start = F.sum(F.col("gap") + F.length("candidate")).over(
        document_window
    ) - F.length("candidate")
    return candidates.select(
        "doc_id", "path", start.alias("start"), "candidate", "before", "after"
    )


def _extract_candidates(text: ColumnLike) -> Column:
    """Return an array of structs with each candidate, its context, and all text since the previous one (`gap`)."""

    def build_finding(gaps: Column, matches: Column, index: Column) -> Column:
        prefix = F.regexp_extract(matches[index], _CANDIDATE_PREFIX, 0)
        gap = F.concat(gaps[index], prefix)
        # A long variable name can itself be the previous match, and any number of spaces may follow it.
        preceding_text = F.concat_ws(
            "", F.get(matches, index - 1), F.regexp_replace(gap, r"\h{2,}", " ")
        )
        fields = {
            "candidate": F.substr(matches[index], F.length(prefix) + 1),
            "before": F.right(preceding_text, F.lit(CONTEXT_CHARS)),
            "after": F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)),
            "gap": gap,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    gaps_and_matches = F.array(
        F.split(text, CANDIDATE_PATTERN),
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
    )
    return let(
        gaps_and_matches,
        lambda pair: F.transform(
            pair[1], lambda _, i: build_finding(pair[0], pair[1], i)
        ),
    )


def _extract_cue_contexts(finding: Column, path: Column) -> dict[str, Column]:
    """Return the texts to search for cue words, keyed by source, with camelCase split and all text lowercased."""
    contexts = {
        "value": finding["candidate"],
        "name": F.regexp_extract(finding["before"], r"(\w[\w-]*)\W*$", 1),
        "context": F.concat_ws(" ", finding["before"], finding["after"]),
        "path": path,
    }
    split_contexts = {
        source: F.regexp_replace(text, "(?<=[a-z])(?=[A-Z][a-z])", " ")
        for source, text in contexts.items()
    }
    return {
        source: F.lower(F.coalesce(text, F.lit("")))
        for source, text in split_contexts.items()
    }


def learn_cues(findings: DataFrame) -> Cues:
    """For each context source, select the words whose secret rate differs significantly from the base rate (z-test)."""
    base_rate = findings.agg(F.avg(F.col("is_secret").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    contexts = _extract_cue_contexts(
        F.struct("candidate", "before", "after"), F.col("path")
    )
    context_df = findings.select(
        "is_secret", *[text.alias(source) for source, text in contexts.items()]
    )
    words = F.array_distinct(F.regexp_extract_all("text", F.lit("[a-z]{2,12}"), 0))
    occurrences = context_df.unpivot(
        "is_secret", list(contexts), "place", "text"
    ).withColumn("word", F.explode(words))
    z_score = (F.count_if("is_secret") - base_rate * F.count("*")) / F.sqrt(
        F.count("*") * base_rate * (1 - base_rate)
    )
    significant = (
        occurrences.groupBy("place", "word")
        .agg(z_score.alias("z"))
        .filter(F.abs("z") >= 3.5)
    )
    keyed_cues = significant.withColumn(
        "side", F.concat("place", F.when(F.col("z") > 0, "_for").otherwise("_against"))
    )
    top_cues = top_per_group(keyed_cues, ["side"], [-F.abs("z"), "word"], CUES_PER_SIDE)
    return dict(
        top_cues.groupBy("side").agg(F.sort_array(F.collect_list("word"))).collect()
    )


def features(
    finding: Column, path: Column, dictionary: Sequence[str], cues: Cues
) -> dict[str, Column]:
    """Build features from a (candidate, before, after) struct and its path. A null context or path counts as empty."""
    candidate = finding["candidate"]
    length = F.greatest(F.length(finding["candidate"]), F.lit(1))
    before, after = (
        F.coalesce(finding[field], F.lit("")) for field in ("before", "after")
    )
    words = F.regexp_extract_all(candidate, F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), 0)
    known_words = F.filter(
        words,
        lambda word: F.array_contains(
            F.split(F.lit(" ".join(dictionary)), " "), F.lower(word)
        ),
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def has_cue(text: Column, cue_key: str) -> Column:
        patterns = [
            word if len(word) > 3 else f"{word}(?![a-z])"
            for word in cues.get(cue_key, ())
        ]
        return text.rlike("|".join(patterns)) if patterns else F.lit(False)

    contexts = {
        f"{source}_{polarity}": text
        for source, text in _extract_cue_contexts(finding, path).items()
        for polarity in ("for", "against")
    }
    return {
        "length": length,
        "digits": match_ratio(r"\d"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "separators": match_ratio("[-_/.]"),
        "symbols": match_ratio(r"[^\w\s/.-]"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": match_ratio(r"\d(?=[A-Za-z])|[A-Za-z](?=\d)"),
        "repeated_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": F.length(F.array_join(known_words, "")) / length,
        "is_expression": candidate.rlike(
            r"^(?:[\w.]+[(\[].*[)\]]|\$?[{<].*[>}]|\$[A-Z_]+)$"
        ),
        "assigned": before.rlike(rf"[=:]>?\h*[{_QUOTES}]?$"),
        "quoted": before.rlike(f"[{_QUOTES}]$"),
        "in_address": before.rlike(r"://[^\s/:]*:$") & after.startswith("@"),
        **{cue_key: has_cue(text, cue_key) for cue_key, text in contexts.items()},
    }


def feature_vector(
    finding: Column, path: Column, dictionary: Sequence[str], cues: Cues
) -> Column:
    """Assemble `features` into a single array of doubles."""
    return F.array(
        *[
            value.cast("double")
            for value in features(finding, path, dictionary, cues).values()
        ]
    )


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest; `roots` indexes each tree's root in `nodes`. A secret needs a strict majority vote."""

    dictionary: Sequence[str]
    cues: Cues
    nodes: Sequence[Node]
    roots: Sequence[int]
    depth: int

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        num_trees: int = 31,
        depth: int = 8,
        max_rows: int = 100_000,
    ) -> SecretScanner:
        """Train on at most `max_rows` labelled findings (candidate, before, after, path, is_secret).

        Rows with a null candidate or label are dropped, and duplicates are kept. If no rows remain, false positives
        cannot be learnt, so the scanner classifies every candidate as a secret.
        """
        if len(dictionary) > MAX_DICTIONARY_WORDS:
            raise ValueError(
                f"The dictionary is part of the query plan; {MAX_DICTIONARY_WORDS} words are the limit."
            )
        columns = ["candidate", "before", "after", "path", "is_secret"]
        labelled = findings.select(columns).dropna(subset=["candidate", "is_secret"])
        sample = materialize(bounded_sample(labelled, max_rows, *columns))
        if sample.isEmpty():
            return cls(dictionary, {}, [(0, 1.0, 0, 0)], [0], 1)
        cues = learn_cues(sample)
        vector = array_to_vector(
            feature_vector(F.struct(*columns), F.col("path"), dictionary, cues)
        )
        train_df = materialize(
            sample.select(vector, F.col("is_secret").cast("double")).toDF(
                "features", "label"
            )
        )
        # Some features matter only for rare finding types, and the small default subset would seldom include them.
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=depth, minInstancesPerNode=2, seed=0
        )
        forest = classifier.setFeatureSubsetStrategy("0.5").fit(train_df)
        return cls(dictionary, cues, *read_trees(findings.sparkSession, forest), depth)

    def probability(self, finding: Column, path: Column) -> Column:
        """Return the fraction of trees that classify a (candidate, before, after) struct as a secret."""
        feature, threshold, left, right = (
            F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{dtype}>")
            for values, dtype in zip(
                zip(*self.nodes, strict=True),
                ("int", "double", "int", "int"),
                strict=True,
            )
        )

        def predict_tree(vector: Column, root: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return F.when(
                    vector[feature[node]] <= threshold[node], left[node]
                ).otherwise(right[node])

            return threshold[
                F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
            ]

        def sum_votes(vector: Column) -> Column:
            return F.aggregate(
                F.lit(list(self.roots)),
                F.lit(0.0),
                lambda acc, root: acc + predict_tree(vector, root),
            )

        return let(
            feature_vector(finding, path, self.dictionary, self.cues), sum_votes
        ) / len(self.roots)

    def scan(self, documents: DataFrame, path: str = "path") -> DataFrame:
        """Return the rows of `find_candidates` with their `probability` and the predicted `is_secret` label."""
        probability = self.probability(
            F.struct("candidate", "before", "after"), F.col("path")
        )
        scored = find_candidates(documents, path).withColumn("probability", probability)
        return scored.withColumn("is_secret", F.col("probability") > 0.5)

    def redact(self, text: ColumnLike, path: ColumnLike) -> Column:
        """Replace each secret with MASK, leaving the rest of the text unchanged. Null input returns null."""

        def redact_segment(finding: Column) -> Column:
            is_secret = self.probability(finding, column(path)) > 0.5
            return F.concat(
                finding["gap"], F.when(is_secret, MASK).otherwise(finding["candidate"])
            )

        segments = F.array_append(
            F.transform(_extract_candidates(text), redact_segment),
            F.element_at(F.split(text, CANDIDATE_PATTERN), -1),
        )
        return F.when(
            column(text).rlike(CANDIDATE_PATTERN), F.array_join(segments, "")
        ).otherwise(column(text))


def read_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> tuple[list[Node], list[int]]:
    """Extract a fitted forest's nodes and root indices by saving the model and reading its Parquet node table."""
    model_dir = scratch_folder(spark, "forest")
    forest.save(model_dir)
    node_rows = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .orderBy("treeID", "id")
        .collect()
    )
    node_indices = {
        (node.treeID, node.id): index for index, node in enumerate(node_rows)
    }
    nodes = []
    for index, node in enumerate(node_rows):
        if node.leftChild < 0:
            nodes.append((0, node.prediction, index, index))
        else:
            children = (
                node_indices[node.treeID, child]
                for child in (node.leftChild, node.rightChild)
            )
            nodes.append(
                (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold[0],
                    *children,
                )
            )
    return nodes, [
        index for (_, node_id), index in node_indices.items() if node_id == 0
    ]
