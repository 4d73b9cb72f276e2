import collections
import re
import zlib

import numpy as np
import pytest

from fitloom.llm.language import FEATURE_BITS, LanguageIdentifier
from fitloom.llm.queries import document_languages
from tests.llm.support import make_documents, prose
from tests.support import frame, read_pandas

LABELLED_SCHEMA = "text string, lang string"


def classify(spark, model, texts):
    documents = make_documents(
        spark, list(enumerate(texts)), clashing=["lang", "score"]
    )
    return [
        prediction
        for _, prediction in sorted(
            documents.select("doc_id", model.classify("text")).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages, the first of which uses two scripts."""
    source_labels = [("aa", "first"), ("cc", "first"), ("bb", "second")]
    rows = [
        (prose(1 + 3 * seed, seed, source), lang)
        for seed in range(80)
        for source, lang in source_labels
    ]
    edge_cases = [
        (None, "first"),
        ("", "second"),
        ("123", "digits"),
        (prose(50, 0, "dd"), None),
        *rows[-1:] * 300,
    ]
    return LanguageIdentifier.fit(
        make_documents(
            spark, rows + edge_cases, LABELLED_SCHEMA, clashing=["draw", "found"]
        ),
        3,
        100,
    )


def test_recognises_both_scripts_and_rejects_unknown_languages(spark, model):
    predictions = classify(
        spark,
        model,
        [prose(120, 1_000, source) for source in ("aa", "cc", "bb", "dd")]
        + ["ελληνικά " * 9],
    )
    assert model.languages == ["first", "second"]
    assert [row.lang_pred for row in predictions if row.score > 0.85] == [
        "first",
        "first",
        "second",
    ]
    assert [row.rejected for row in predictions] == [False, False, False, True, True]
    assert {row.lang_pred for row in predictions} <= set(model.languages)


def test_classifies_edge_case_texts(spark, model):
    plain = prose(40, 7, "bb")
    texts = [
        None,
        "",
        " 12 ?! 😀",
        plain,
        plain.upper().replace(" ", "!! 7 "),
        prose(300_000, 8, "bb"),
        "keit",
    ]
    predictions = classify(spark, model, texts)
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, True, 0)] * 3
    assert predictions[3] == predictions[4]
    assert [(row.lang_pred, row.rejected) for row in predictions[3:]] == [
        ("second", False)
    ] * 4
    assert classify(spark, model, []) == []


def test_score_is_tfidf_cosine_similarity_and_ties_break_alphabetically(spark):
    rows = [("abc abd", "y"), ("abc abd", "x"), ("xyz ab", "z")]

    def count_ngrams(text):
        padded = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return collections.Counter(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )

    def compute_tfidf(text):
        idf = {
            ngram: 1
            + np.log(4 / (1 + sum(ngram in count_ngrams(doc) for doc, _ in rows)))
            for ngram in count_ngrams(text)
        }
        weights = {
            ngram: (1 + np.log(count)) * idf[ngram]
            for ngram, count in count_ngrams(text).items()
        }
        return {
            ngram: weight / np.linalg.norm(list(weights.values()))
            for ngram, weight in weights.items()
        }

    (prediction,) = classify(
        spark,
        LanguageIdentifier.fit(make_documents(spark, rows, LABELLED_SCHEMA)),
        ["Abc, abq"],
    )
    cosine = sum(
        weight * compute_tfidf("abc abd").get(ngram, 0)
        for ngram, weight in compute_tfidf("Abc, abq").items()
    )
    assert (prediction.lang_pred, prediction.score) == (
        "x",
        pytest.approx(cosine, rel=1e-5),
    )


def test_multi_centroid_prediction_and_rejection_match_dense_reference(spark, model):
    def hash_ngram(ngram):
        hashed = 0
        for character in ngram.replace(" ", "\0"):
            hashed = (hashed + ord(character) + 1) * 0x9E3779B1 % 2**32
        return hashed >> 32 - FEATURE_BITS

    texts = [
        f"{prose(count, 0, source)} {prose(60 - count, 0, 'dd')}"
        for source in ("aa", "bb", "cc")
        for count in (3, 30, 59)
    ]
    predictions = classify(spark, model, texts)
    for text, row in zip(texts, predictions, strict=True):
        ngrams = [
            f" {text} "[i : i + n] for n in (2, 3) for i in range(len(text) + 3 - n)
        ]
        counts = np.bincount(list(map(hash_ngram, ngrams)), minlength=len(model.idf))
        vector = (counts > 0) * (1 + np.log(counts.clip(1))) * model.idf
        cosines = model.centroids @ vector / np.linalg.norm(vector)
        language_index = model.owners[cosines.argmax()]
        length_bucket = int(np.log2(np.count_nonzero(counts)))
        is_rejected = 1 - cosines.max() > model.radii[language_index, length_bucket]
        assert row[:3] == (
            model.languages[language_index],
            pytest.approx(cosines.max(), rel=1e-4),
            is_rejected,
        )
    assert len(model.centroids) > len(model.languages) and {
        row.rejected for row in predictions
    } == {False, True}


def test_empty_training_set_predicts_undetermined_language(spark):
    predictions = classify(
        spark,
        LanguageIdentifier.fit(make_documents(spark, [], LABELLED_SCHEMA)),
        ["word", None],
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = frame(document_languages(spark, data_dir), "doc_id").merge(
        read_pandas(data_dir, "documents"), how="right"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].dropna(subset=["text", "lang"])
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() <= 0.02
