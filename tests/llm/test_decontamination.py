import itertools
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import latent
from fitloom.llm.decontamination import (
    Decontaminator,
    longest_windowed_subsequence,
    longest_common_run,
    longest_common_subsequence,
)
from fitloom.llm.latent import randomised_svd
from fitloom.llm.queries import contaminated_documents
from fitloom.runtime import local_table
from tests.llm.support import make_documents, edited, prose, sorted_rows, words
from tests.support import frame, read_pandas

ITEM_SCHEMA = "item_id bigint, text string, solution string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_alignments_match_dynamic_programming(item, text):
    lcs_lengths, run_lengths = np.zeros((2, len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        is_match = item[i] == text[j]
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + is_match, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
        )
        run_lengths[i + 1, j + 1] = (run_lengths[i, j] + 1) * is_match
    assert longest_common_subsequence(item, text) == lcs_lengths[-1, -1]
    assert longest_common_run(item, text) == run_lengths.max()


def test_randomised_svd_recovers_top_singular_values_and_vectors(spark):
    rng = np.random.default_rng(0)
    dense = (rng.normal(size=(200, 40)) * 0.6 ** np.arange(40)) @ np.linalg.qr(
        rng.normal(size=(40, 40))
    )[0]
    rows = [(list(range(40)), row) for row in dense]
    values, vectors = randomised_svd(
        local_table(spark, rows, "terms array<bigint>, weights array<double>"), 40, 4
    )
    _, exact_values, exact_vectors = np.linalg.svd(dense)
    np.testing.assert_allclose(values, exact_values[:4], rtol=1e-4)
    np.testing.assert_allclose(
        np.abs(exact_vectors[:4] @ vectors), np.eye(4), atol=1e-3
    )


def test_detects_paraphrases_across_blocks_without_false_positives(spark):
    items = [words(15 + i % 45, i) for i in range(300)]
    paraphrases = [edited(item, len(item) // 4, i) for i, item in enumerate(items)]
    rows = [
        (n, f"{prose(n, 3_000 + n)} {text} {prose(40, 1_000 + n)}")
        for n, text in enumerate(paraphrases)
    ]
    rows += [(1_000 + i, prose(300, 2_000 + i)) for i in range(200)]
    rows += [
        (2_000 + i, " ".join(random.Random(0).sample(item, 40)))
        for i, item in enumerate(items[30:40])
    ]
    benchmark = local_table(
        spark,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    matches = Decontaminator(block_bytes=50_000).matches(
        make_documents(spark, rows), benchmark
    )
    leaks = matches.filter("is_leak").collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks)
    assert len(leaks) >= 0.9 * len(items)


def test_block_size_does_not_affect_matches_or_scan_count(spark):
    items = [words(8 + i, i) for i in range(40)]
    rows = [
        (n, f"{prose(30, 100 + n)} {edited(item, len(item) * n // 90, n)}")
        for n, item in enumerate(items)
    ]
    benchmark = local_table(
        spark,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = make_documents(spark, rows).mapInArrow(
        count_rows, "doc_id bigint, text string"
    )
    results = []
    for block_bytes in (1 << 20, 1_500):
        rows_read.value = 0
        matches = (
            Decontaminator(block_bytes=block_bytes)
            .matches(documents, benchmark)
            .drop("cosine")
            .collect()
        )
        results.append((sorted_rows(matches), rows_read.value))
    assert results[0] == results[1]
    assert {match.is_leak for match in matches} == {False, True}


def test_short_item_precision_and_recall_against_all_pairs_alignment(spark):
    items = [
        words(length, 10 * n + length, "bb") for length in (4, 6, 9) for n in range(30)
    ]
    quotes = [edited(item, n % 2, n).split() for n, item in enumerate(items)]
    texts = [
        words(n, 1_000 + n, "bb") + quote + words(50, 2_000 + n, "bb")
        for n, quote in enumerate(quotes)
    ]
    pairs = itertools.product(enumerate(texts), enumerate(items))
    expected = {
        (i, j)
        for (i, text), (j, item) in pairs
        if longest_windowed_subsequence(item, text) >= 0.7 * len(item)
    }
    benchmark = local_table(
        spark,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    matches = Decontaminator().matches(
        make_documents(spark, enumerate(map(" ".join, texts))), benchmark
    )
    actual = set(
        map(tuple, matches.filter("is_leak").select("doc_id", "item_id").collect())
    )
    assert actual <= expected
    for start in (0, 30, 60):
        expected_for_length = {
            pair for pair in expected if start <= pair[1] < start + 30
        }
        assert len(actual & expected_for_length) >= 0.9 * len(expected_for_length) >= 27


def test_report_handles_answers_quotes_and_edge_cases(spark):
    question = words(40, 1, "bb")
    long_item = words(300, 2, "cc")
    paraphrase = " ".join(
        word if i % 5 < 3 else "reworded" for i, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "forty two"),
        (2, " ".join(long_item), None),
        (3, None, "x"),
        (4, " ?! ", None),
    ]
    rows = [
        (1, f"{prose(30_000, 3)} “{'!! '.join(question).upper()}”"),
        (2, f"{paraphrase}. Answer: Forty-two."),
        (3, f"{paraphrase}. Answer: unknown."),
        (4, f"{prose(50, 4)} {' '.join(long_item[100:120])} {prose(50, 5)}"),
        *[
            (5, None),
            (6, ""),
            (7, "?!"),
            (8, prose(80, 6)),
            (8, prose(80, 6)),
            (None, " ".join(question)),
        ],
    ]
    documents = make_documents(
        spark, rows, clashing=["item_id", "items", "contaminated"]
    )
    report = (
        Decontaminator()
        .report(
            documents, local_table(spark, items + items[:1], ITEM_SCHEMA), "solution"
        )
        .collect()
    )
    assert len(report) == len(rows)
    assert {row.doc_id: row.item_ids for row in report if row.contaminated} == {
        1: [1],
        2: [1],
        4: [2],
        None: [1],
    }


def test_empty_tables(spark):
    decontaminator = Decontaminator()
    one_document = make_documents(spark, [(1, "some text")])
    assert (
        decontaminator.report(
            make_documents(spark, []),
            local_table(spark, [(1, "some text", None)], ITEM_SCHEMA),
        ).count()
        == 0
    )
    for items in ([], [(1, "", None)]):
        assert tuple(
            decontaminator.report(
                one_document, local_table(spark, items, ITEM_SCHEMA)
            ).first()
        ) == (1, False, [], 0)


def test_job_flags_documents_with_13_gram_overlap(spark, data_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_pandas(data_dir, "benchmark").text)
    )
    texts = read_pandas(data_dir, "documents").sort_values("doc_id").text
    expected = [not benchmark_ngrams.isdisjoint(extract_ngrams(text)) for text in texts]
    assert any(expected)
    assert (
        frame(contaminated_documents(spark, data_dir), "doc_id").contaminated.tolist()
        == expected
    )


def test_latent_space_matches_svd_of_all_passages(spark):
    query_words, rng = words(60, 0), random.Random(0)
    rows = [
        (n, " ".join(rng.choices([*query_words, "unlisted"], k=n % 70)) or None)
        for n in range(1_300)
    ]
    documents = make_documents(spark, rows)
    queries = make_documents(spark, [(0, " ".join(query_words))])
    vocabulary = latent.Vocabulary(queries)
    space = latent.LatentSpace.fit(vocabulary, documents, queries, rank=30)

    tokenized = latent.TokenizedTexts.of(pa.array([text for _, text in rows]))
    doc_terms = np.concatenate(
        [
            np.unique(terms)
            for terms in np.split(vocabulary.terms(tokenized), tokenized.offsets[1:-1])
        ]
    )
    idf = np.append(
        np.log((len(rows) + 2) / (np.bincount(doc_terms)[: vocabulary.size] + 1)),
        [0, 0],
    )
    matrix = latent._build_tfidf_matrix(documents, vocabulary, idf).union(
        latent._build_tfidf_matrix(queries, vocabulary, idf)
    )
    _, vectors = randomised_svd(matrix, len(idf), 30)
    expected = (
        idf[:, None]
        * vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)
    )
    np.testing.assert_allclose(
        space.vectors @ space.vectors.T, expected @ expected.T, atol=1e-3
    )
