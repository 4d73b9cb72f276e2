"""Tests for the trained tagger and the jobs that use it. The short sentences here are synthetic."""

import itertools

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from fitloom.operators.text import perceptron, tagging
from fitloom.operators.text.tagging import Tagger
from fitloom.plans import visits
from fitloom.runtime import run_concurrently, local_table
from tests.support import frame, read_pandas, read_report

LEXICON_SCHEMA = "word string, word_class string, lemma string"
TRAINING_SCHEMA = "id bigint, tokens array<string>, tags array<string>"


def best_path(scores, transitions):
    def score_path(path):
        return (
            scores[np.arange(len(path)), path].sum()
            + transitions[[-1, *path[:-1]], path].sum()
        )

    return max(
        map(list, itertools.product(range(scores.shape[1]), repeat=len(scores))),
        key=score_path,
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 2, 6])
    scores = rng.normal(size=(18, 3))
    transitions = rng.normal(size=(4, 3))
    transitions[[0, 3], 2] = -np.inf
    expected = [
        tag
        for emissions in np.split(scores, lengths.cumsum()[:-1])
        for tag in best_path(emissions, transitions)
    ]
    assert perceptron.viterbi(scores, lengths, transitions).tolist() == expected


def test_train_pass_matches_naive_averaged_perceptron():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 4, 5, 10, 13])
    attributes = rng.integers(0, 7, (13, 2))
    gold = rng.integers(-1, 3, 13)
    init_weights = rng.normal(size=(7, perceptron.WINDOW, 3))
    init_transitions = rng.normal(size=(4, 3))
    weights = init_weights.copy()
    transitions = init_transitions.copy()
    deltas = []
    for idx in np.random.default_rng(5).permutation(4):
        attrs, labels = (
            values[offsets[idx] : offsets[idx + 1]] for values in (attributes, gold)
        )
        features = [
            (i, a, i - j + 2)
            for i, j in np.ndindex(len(attrs), len(attrs))
            if abs(i - j) <= 2
            for a in attrs[j]
        ]
        scores = -2.0 * (labels[:, None] == np.arange(3))
        for token, attribute, slot in features:
            scores[token] += weights[attribute, slot]
        predicted = best_path(scores, transitions)
        for path, sign in (
            (np.where(labels < 0, predicted, labels), 1),
            (predicted, -1),
        ):
            np.add.at(transitions, ([-1, *path[:-1]], path), sign)
            for token, attribute, slot in features:
                weights[attribute, slot, path[token]] += sign
        deltas.append(
            ((weights - init_weights).reshape(7, -1), transitions - init_transitions)
        )

    block = {"columns": attributes.ravel(), "sentences": offsets, "gold": gold}
    weight_updates, transition_updates = perceptron.train_pass(
        block,
        init_weights.reshape(7, -1),
        init_transitions,
        2.0,
        seed=5,
        batch_sentences=1,
    )
    weight_deltas, transition_deltas = zip(*deltas, strict=True)
    np.testing.assert_allclose(
        weight_updates[:, :-1],
        np.hstack([weight_deltas[-1], np.mean(weight_deltas, axis=0)]),
        atol=1e-12,
    )
    np.testing.assert_allclose(
        transition_updates[:2],
        [transition_deltas[-1], np.mean(transition_deltas, axis=0)],
        atol=1e-12,
    )


def test_tagger_without_valid_training_labels_returns_null_tags(spark):
    lexicon = local_table(spark, [], LEXICON_SCHEMA)
    train_df = local_table(spark, [(1, ["a", "b"], ["?", None])], TRAINING_SCHEMA)
    assert Tagger.fit(train_df, lexicon).with_tags(
        train_df, "id", "tokens", lexicon
    ).first().tags == [None, None]


def test_extract_entities_splits_spans_at_bio_boundaries(spark):
    rows = [
        (1, list("abcdefgh"), ["B-X", "I-X", "B-X", "I-Y", "O", None, "I-X", "I-X"]),
        (2, [], []),
        (3, None, None),
    ]
    entities = (
        local_table(spark, rows, TRAINING_SCHEMA)
        .select(F.inline(tagging.extract_entities("tokens", "tags")))
        .collect()
    )
    assert list(map(tuple, entities)) == [
        (0, 2, "a b", "X"),
        (2, 1, "c", "X"),
        (3, 1, "d", "Y"),
        (6, 2, "g h", "X"),
    ]


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("visits"))
    jobs = {
        "lemmas": lambda: frame(
            visits.visit_class_lemmas(spark, data_dir), "review_id"
        ),
        "comparison": lambda: visits.visit_tagger_comparison(
            spark, data_dir
        ).toPandas(),
        "names": lambda: frame(
            visits.visit_named_entities(spark, data_dir, output_dir),
            "review_id",
            "token_no",
        ),
        "statements": lambda: frame(
            visits.visit_statements(spark, data_dir), "review_id", "sentence_no"
        ),
    }
    return dict(
        zip(jobs, run_concurrently(spark, list(jobs.values())), strict=True)
    ) | {"folder": output_dir}


def test_lemmas_use_word_classes_that_match_held_out_labels(results, data_dir):
    lexicon = (
        read_pandas(data_dir, "lexicon").dropna(subset="word_class").set_index("word")
    )
    lemmas = {
        (word, row.word_class): row.lemma
        for word, row in lexicon.dropna(subset="lemma").iterrows()
    }
    reviews = read_pandas(data_dir, "visit_reviews")
    matches = []
    lexicon_override_matches = []
    assert len(results["lemmas"]) == len(reviews)
    for row in reviews.merge(results["lemmas"]).itertuples():
        if row.review is None:
            assert row.word_classes is None and row.lemmatized is None
            continue
        delimited_text = regex.sub(
            r"(?i)(?<=[\pL\pN_])(n't|'s)(?![\pL\pN_])", "\0\\1", row.review
        )
        tokens = [
            token.lstrip("\0")
            for token in regex.findall(r"(?i)\0n't|\0's|[\pL\pN_]+|\S", delimited_text)
        ]
        tagged_tokens = zip(tokens, row.word_classes, strict=True)
        assert row.lemmatized == " ".join(
            lemmas.get((token.lower(), word_class), token)
            for token, word_class in tagged_tokens
        )
        if (
            row.review_id % 10 < 2
            and row.hand_tags is not None
            and len(row.hand_tags) == len(tokens)
        ):
            for token, tag, predicted in zip(
                tokens, row.hand_tags, row.word_classes, strict=True
            ):
                if tag:
                    expected = {"J": "a", "R": "r", "V": "v"}.get(tag[0], "n")
                    matches.append(predicted == expected)
                    lexicon_override_matches += [predicted == expected] * (
                        lexicon.word_class.get(token.lower(), expected) != expected
                    )
    assert np.mean(matches) >= 0.97
    assert np.mean(lexicon_override_matches) >= 0.6


def test_trained_tagger_outperforms_rules_on_held_out_reviews(results):
    report = results["comparison"]
    accuracy = (report.recall * report.support).groupby(
        report.tagger
    ).sum() / report.groupby("tagger").support.sum()
    assert accuracy["trained"] > max(0.95, accuracy["rules"] + 0.03)


def test_named_entities_cover_all_types_and_meet_metric_thresholds(results):
    assert set(results["names"].entity_type) == set(visits.ENTITY_TYPES)
    assert (
        read_report(results["folder"], "held_out")[["precision", "recall"]] > 0.7
    ).all(axis=None)


def test_most_sentences_have_a_subject_and_a_predicate(results):
    assert (
        results["statements"][["subject", "predicate"]].notna().all(axis=1).mean() > 0.8
    )


def test_correctly_tagged_sentences_skip_attribute_weight_updates(monkeypatch):
    gold = np.arange(12) % 3
    updated_shapes = []
    original_update = perceptron._AveragedWeights.update
    weights = np.zeros((3, perceptron.WINDOW, 3))
    weights[:, perceptron.CONTEXT_RADIUS] = 10 * np.eye(3)

    def update_spy(self, *args):
        updated_shapes.append(self.current.shape)
        original_update(self, *args)

    monkeypatch.setattr(perceptron._AveragedWeights, "update", update_spy)
    block = {"columns": gold, "gold": gold, "sentences": np.array([0, 5, 6, 12])}
    weight_updates, transition_updates = perceptron.train_pass(
        block, weights.reshape(3, -1), np.zeros((4, 3)), margin=2.0, seed=0
    )
    assert (
        updated_shapes == [(4, 3)]
        and not weight_updates[:, :-1].any()
        and not transition_updates[:2].any()
    )
