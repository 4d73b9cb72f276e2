import pytest

import corpus_pipeline
from fitloom.llm.pieces import PieceModel
from tests.llm.support import make_documents, edited, prose, sorted_rows, words
from tests.support import write_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Dummy key used only for testing.
KEY = "9d41c07be2a85f36d1e0b74c58a9f2036be1d7c4"
BENCHMARK_ITEM = prose(30, 500, "bb")


@pytest.fixture
def folder(tmp_path):
    return write_table(
        tmp_path,
        "benchmark",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM), (2, prose(40, 501))],
    )


def corpus():
    """Return the input document rows and the expected output text of each retained document."""
    texts = {
        seed: prose(100 + seed, seed, "aa" if seed % 2 else "bb") for seed in range(60)
    }
    texts[61] = f'{prose(200, 61)} token = "{KEY}" {prose(20_000, 62)}'
    expected_texts = {
        doc_id: text.replace(KEY, "[REDACTED]") for doc_id, text in texts.items()
    }
    texts |= {100: None, 101: "", 103: texts[1], 105: edited(words(159, 59), 1, 0)}
    texts[106] = f"{prose(90, 63, 'bb')} {BENCHMARK_ITEM}"
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    return [*rows, (107, prose(100, 64, "cc"), None, "web", None)], expected_texts


def test_applies_all_stages_and_retains_clean_documents(spark, folder):
    rows, expected_texts = corpus()
    tokens_df = corpus_pipeline.run(
        spark, write_table(folder, "documents", SCHEMA, rows)
    )
    assert tokens_df.count() == len(expected_texts)
    assert (
        dict(tokens_df.select("doc_id", PieceModel().decode("ids")).collect())
        == expected_texts
    )


def test_stages_preserve_schema_with_name_collisions_null_ids_and_duplicates(
    spark, folder
):
    rows, expected_texts = corpus()
    edge_case_rows = [rows[0], (None, prose(80, 65), None, None, None)]
    docs_df = make_documents(
        spark,
        rows + edge_case_rows,
        SCHEMA,
        ["kept", "document", "rejected", "_salt", "_right_doc_id", "path"],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df.checkpoint()
    assert docs_df.count() == len(expected_texts) + 2
    assert docs_df.filter("n_chars = length(text)").count() == docs_df.count()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_null_and_empty_texts(spark, folder, name):
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "web", 0),
        (2, "", "aa", "web", 0),
        (None, "", None, None, 0),
    ]
    docs_df = make_documents(
        spark,
        rows,
        SCHEMA,
        ["ids", "encoded", "n_tokens", "kept", "is_leak", "candidate"],
    )
    actual = sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder).collect()
    )
    expected_encoded = [
        (1, None, None, None),
        (2, [], 0, True),
        (2, [], 0, True),
        (None, [], 0, True),
    ]
    assert actual == sorted_rows(
        expected_encoded if name == "sentencepiece" else docs_df.collect()
    )


def test_empty_table(spark, folder):
    assert (
        corpus_pipeline.run(spark, write_table(folder, "documents", SCHEMA, [])).count()
        == 0
    )
