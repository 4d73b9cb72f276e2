import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.queries import repeated_passages
from fitloom.llm.repeats import remove_duplicate_substrings
from fitloom.llm.suffix_array import SuffixSorter, difference_cover
from tests.llm.support import make_documents, edited, prose, sorted_rows, words
from tests.support import read_pandas


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (data[offset : offset + length], doc_id)
            for offset in range(len(data) - length + 1)
        )
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def found(spark, rows, length, **options):
    result = remove_duplicate_substrings(
        make_documents(spark, rows, clashing=["home", "route", "kept"]),
        length,
        **options,
    ).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(list, row.spans)), bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize("period", [2, 4, 8, 16, 64, 1024])
def test_difference_cover_is_complete_and_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a, b in itertools.product(cover, cover)} == set(
        range(period)
    )
    assert len(cover) <= 1.5 * period**0.5 + 1


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"\0", b"a", b"ab", b"\xff", b"a" * 20, b"ab" * 19, b"\0" * 17]
        ),
        max_size=25,
    ),
    st.sampled_from([2, 4, 16, 32]),
    st.sampled_from([1, 16, 1000]),
)
def test_concatenated_buckets_match_suffix_array(parts, period, bucket_size):
    text = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), period).buckets(
        np.arange(len(text)), bucket_size
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def edge_case_rows():
    passage = prose(30, 0)
    original = words(120, 1, "cc")
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 80_000,
        "ab" * 500,
        "ba" * 300,
        "\0" * 70,
    ]
    texts += [
        "\0" * 60,
        passage[:30],
        passage[30:60],
        prose(20_000, 2),
        passage + passage,
    ]
    texts += [
        f"{prose(12, seed)} {passage} {prose(12, -seed)}" for seed in range(3, 40)
    ]
    texts += [edited(original, 3, seed) for seed in range(30)] + [
        " ".join(original)
    ] * 10
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    duplicate_text = prose(40, 50)
    null_id_text = prose(40, 51)
    id_edge_cases = [
        (7, duplicate_text),
        (7, duplicate_text),
        (7, f"{duplicate_text} more"),
        (8, duplicate_text),
    ]
    id_edge_cases += [(None, null_id_text), (None, passage), (9, null_id_text)]
    return [*zip(ids, texts, strict=True), *id_edge_cases]


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"route_load": 8, "home_bytes": 30_000}), (7, {"route_load": 300})],
)
def test_edge_case_rows_match_brute_force(spark, length, options):
    assert found(spark, edge_case_rows(), length, **options) == sorted_rows(
        brute_force(edge_case_rows(), length)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, prose(50, 0))]])
def test_tables_without_duplicate_substrings(spark, rows):
    assert found(spark, rows, 50) == sorted_rows(brute_force(rows, 50))


def test_job_matches_brute_force(spark, data_dir):
    rows = read_pandas(data_dir, "documents")[["doc_id", "text"]].values.tolist()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows, 50)
    ]
    assert sorted_rows(repeated_passages(spark, data_dir).collect()) == sorted_rows(
        expected
    )
