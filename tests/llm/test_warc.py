import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from fitloom.llm.queries import archived_pages, sql_equivalent
from fitloom.llm.warc import build_capture_index, read_warc, write_warc
from tests.llm.support import make_documents, prose, sorted_rows
from tests.support import assert_same_table, read_pandas, run_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_files_conform_to_warc_format_and_dictionary_improves_compression(
    spark, tmp_path
):
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<html>{prose(60, 0)}<p>{prose(20, n)}</p></html>",
        )
        for n in range(600)
    ]
    files_df = write_warc(
        make_documents(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    )
    records = read_warc(spark, str(tmp_path)).collect()
    assert (
        sum(file.records for file in files_df.collect())
        == len(records)
        == 600 + files_df.count()
    )

    size_with_dict = size_without_dict = 0
    for path in tmp_path.iterdir():
        content = path.read_bytes()
        magic, size = struct.unpack("<II", content[:8])
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        file_records = [record for record in records if record.path.endswith(path.name)]
        assert (magic, 8 + size + sum(record.length for record in file_records)) == (
            0x184D2A5D,
            len(content),
        )
        for record in file_records:
            compressed = content[record.offset : record.offset + record.length]
            raw = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
            frame = zstandard.get_frame_parameters(compressed)
            assert (
                frame.has_checksum
                and frame.content_size == len(raw)
                and frame.dict_id == dictionary.dict_id() > 0
            )
            assert raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n")
            assert b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in raw
            size_with_dict = size_with_dict + len(compressed)
            size_without_dict = size_without_dict + len(zstandard.compress(raw))
    assert size_with_dict < size_without_dict / 2


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "fitloom.operators.frames.joins.BROADCAST_BYTES", broadcast_bytes
    )
    # The third page's body and URL are synthetic values that mimic WARC headers.
    header_like_page = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_page = prose(400_000, 0)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nWARC-Type: x", header_like_page),
        (4, "u", long_page),
        (-5, "u", long_page),
    ]
    rows += [
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, None, "twice"),
        (None, "v", "alone"),
    ]
    output_dir = str(tmp_path / "odd [name] 100%")
    write_warc(
        make_documents(
            spark, rows, PAGE_SCHEMA, clashing=["payload", "content", "original"]
        ),
        output_dir,
    )
    records_df = read_warc(spark, output_dir)

    responses = (
        records_df.filter("record_type = 'response'")
        .select("page_id", "payload")
        .collect()
    )
    expected = [
        (page_id, html.encode())
        for page_id, _, html in (rows[i] for i in (1, 2, 3, 5, 6, 8))
    ]
    assert sorted_rows(
        (page_id, bytes(payload)) for page_id, payload in responses
    ) == sorted_rows(expected)
    revisits_df = (
        build_capture_index(records_df)
        .filter("record_type = 'revisit'")
        .select("page_id", "refers_to", "payload_bytes")
    )
    assert sorted_rows(revisits_df.collect()) == sorted_rows(
        [(1, 2, 0), (-5, 4, len(long_page)), (None, 6, 5)]
    )


def test_small_payloads_are_not_deduplicated_and_archives_are_not_overwritten(
    spark, tmp_path
):
    pages_df = make_documents(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    index_df = build_capture_index(read_warc(spark, str(tmp_path))).select(
        "page_id", "refers_to"
    )
    assert sorted_rows(index_df.collect()) == [(1, None), (2, None), (3, 4), (4, None)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))

    # Deliberately truncate one archive.
    archive = next(tmp_path.iterdir())
    archive.write_bytes(archive.read_bytes()[:-3])
    with pytest.raises(PythonException, match="ends within the record"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert (
        write_warc(make_documents(spark, [], PAGE_SCHEMA), str(tmp_path)).count() == 0
    )
    assert build_capture_index(read_warc(spark, str(tmp_path))).count() == 0


def test_job_matches_sql_equivalent_and_brute_force(spark, data_dir):
    actual = archived_pages(spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(data_dir, sql_equivalent("archived_pages")))
    payloads = {
        row.page_id: (row.html or "").encode()
        for row in read_pandas(data_dir, "pages").itertuples()
    }
    for row in actual.to_pylist():
        page_payload = payloads[row["page_id"]]
        canonical_id = max(
            page_id for page_id, payload in payloads.items() if payload == page_payload
        )
        assert (row["payload_bytes"], base64.b32decode(row["payload_digest"])) == (
            len(page_payload),
            hashlib.sha1(page_payload).digest(),
        )
        expected = (
            ("response", None)
            if canonical_id == row["page_id"]
            else ("revisit", canonical_id)
        )
        assert (row["record_type"], row["refers_to"]) == expected
