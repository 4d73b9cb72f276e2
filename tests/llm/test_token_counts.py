import numpy as np
import pytest

from fitloom.llm.queries import document_token_counts, token_file_counts
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.token_files import load_encoding, read_ranks
from fitloom.runtime import local_table
from fitloom.sources.filesystem import list_files
from tests.llm.support import sorted_rows
from tests.support import read_pandas, write_table

END_TOKEN_ID = 257
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "<|endoftext|> é😀"),
    (3, "<|endoftext|> é😀"),
    (None, "word " * 100_000),
]


def brute_force(name, tokens):
    doc_index = start = 0
    for offset, token in enumerate(tokens):
        if token == END_TOKEN_ID:
            yield name, doc_index, start, offset - start, True
            doc_index, start = doc_index + 1, offset + 1
    if start < len(tokens):
        yield name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 8), (">u4", 7), ("<u2", 1 << 20)],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    files = {
        "random": np.random.default_rng(0)
        .choice([1, 256, END_TOKEN_ID], 400, p=[0.45, 0.45, 0.1])
        .tolist(),
        "long documents": [5] * 100 + [END_TOKEN_ID] + [5] * 58 + [END_TOKEN_ID],
        "at block ends": [5] * 7 + [END_TOKEN_ID, END_TOKEN_ID] + [5] * 7,
        "only separators": [END_TOKEN_ID] * 20,
        "no separator": [5] * 30,
        "no token": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, token_type).tobytes() + b"\1")
    files_df = list_files(spark, str(tmp_path))
    nulls_df = local_table(
        spark, [(None, 4), ("file:/nowhere", None)], "path string, length bigint"
    )
    input_df = files_df.union(files_df).union(nulls_df)
    counts = count_tokens(
        input_df.selectExpr("*", "0 AS block", "0 AS start"),
        END_TOKEN_ID,
        token_type,
        block_tokens,
    ).collect()
    expected = [
        row for name, tokens in files.items() for row in brute_force(name, tokens)
    ]
    assert sorted_rows(
        (row.path.rpartition("/")[2], *row[1:]) for row in counts
    ) == sorted_rows(expected)


def test_no_files(spark, tmp_path):
    (tmp_path / "empty").touch()
    assert token_file_counts(spark, str(tmp_path)).count() == 0


def check_export(spark, input_dir, rows, output_dir):
    encoding = load_encoding(read_ranks())
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or "")), True)
        for doc_id, text in rows
    ]
    assert sorted_rows(
        document_token_counts(spark, input_dir, str(output_dir)).collect()
    ) == sorted_rows(expected)
    texts = []
    for row in spark.read.parquet(str(output_dir / "index")).collect():
        tokens = np.fromfile(
            row.path.removeprefix("file:"), "<u2", row.n_tokens, offset=2 * row.start
        )
        texts.append((row.doc_id, encoding.decode(tokens.tolist())))
    assert sorted_rows(texts) == sorted_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_counts_match_tokenizer_and_index_locates_every_document(
    spark, tiny_dir, tmp_path
):
    check_export(
        spark,
        tiny_dir,
        read_pandas(tiny_dir, "documents")[["doc_id", "text"]].values.tolist(),
        tmp_path,
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty table", "odd rows"])
def test_exports_edge_case_tables(spark, tmp_path, rows):
    schema = "doc_id bigint, text string, path string"
    check_export(
        spark,
        write_table(tmp_path, "documents", schema, [(*row, "other") for row in rows]),
        rows,
        tmp_path,
    )
