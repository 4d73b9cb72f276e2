"""Read and write WARC archives with Zstandard dictionary compression.

Compressing each record independently allows random access, but a single web page is too small to compress well, so all
records share a dictionary trained on a sample of them. A `.warc.zst` file consists of a skippable frame holding the
dictionary, followed by one frame per record. Each file is self-contained.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.llm.sampling import bounded_sample
from fitloom.llm.texts import CHUNK_BYTES, chunk_slices, prepare_for_python_tasks
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize, task_count
from fitloom.sources import filesystem

# Defined by the WARC 1.1 standard and its Zstandard extension.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SAMPLE_BYTES = 16 << 10
"""Maximum payload bytes per sampled record used for dictionary training."""

RECORDS_SCHEMA = (
    "path string, offset bigint, length bigint, record_type string, record_id string, page_id bigint, url string, "
    "refers_to_record string, payload_digest string, payload binary"
)

_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    sample_records: int = 2_000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write (page_id, url, html) rows to WARC files in `folder` and return (path, records, length) for each file.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes the `response`, and the others become `revisit` records that
    refer to it. Null ids rank lowest. The id is stored in the `WARC-Page-ID` header, and a null URL becomes
    `about:blank`. Each row produces one record regardless of its size, including duplicate rows. Other columns are
    ignored.

    The dictionary is trained on at most `sample_records` records. Each task writes one file, which becomes visible only
    once complete, and a retried task overwrites its own file. Empty input produces no files. `folder` must not already
    contain archives.
    """
    spark = pages.sparkSession
    root = filesystem.qualify_path(spark, folder)
    if filesystem.glob_paths(spark, root, "*.warc.zst"):
        raise FileExistsError(f"{root} holds archives already.")
    filesystem.make_folder(spark, root)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    captures = _with_originals(pages, min_revisit_bytes)
    truncated = captures.withColumn("payload", F.substring("payload", 1, SAMPLE_BYTES))
    sample = (
        bounded_sample(truncated, sample_records, "page_id", "url")
        .toArrow()
        .to_pylist()
    )
    dictionary = _train_dictionary(
        [_build_page_record(row, date) for row in sample], dictionary_bytes, level
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in chunk_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        for first_row in rows:
            name = f"part-{TaskContext.get().partitionId():07d}.warc.zst"
            records = (
                _build_page_record(row, date)
                for row in itertools.chain([first_row], rows)
            )
            with filesystem.create_in_task(f"{root}/{name}") as stream:
                count = _compress(
                    itertools.chain([_build_info_record(name, date)], records),
                    dictionary,
                    level,
                    stream,
                )
                length = stream.tell()
            yield pa.record_batch(
                {"path": [f"{root}/{name}"], "records": [count], "length": [length]}
            )

    return materialize(
        captures.mapInArrow(
            write_partition, "path string, records bigint, length bigint"
        )
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, payload, original), matching payloads by SHA-256. `original` is set only for revisits."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = prepare_for_python_tasks(
        pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page = F.struct("page_id", "url")
    eligible = df.filter(F.octet_length("payload") >= min_revisit_bytes).select(
        "content", page.alias("page")
    )
    groups = eligible.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        df,
        materialize(groups.filter(F.col("copies") > 1)),
        ["content"],
        frequency="copies",
    )
    original = F.when(~F.col("original").eqNullSafe(page), F.col("original"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, records, k=512, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few records to train on. Fall back to a raw content dictionary, which the format also supports.
        return b"".join(records)[:size]


def _compress(
    records: Iterable[bytes], dictionary: bytes, level: int, stream: BinaryIO
) -> int:
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    stream.write(
        struct.pack(_FRAME_HEADER, DICTIONARY_FRAME, len(compressed_dict))
        + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    count = 0
    for record in records:
        stream.write(compressor.compress(record))
        count += 1
    return count


def _digest(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]")


def _build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_info_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: fitloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_record(headers | revisit_headers, http_head)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all `.warc.zst` files under `folder` into a DataFrame with `RECORDS_SCHEMA`.

    `offset` and `length` locate a record's frame in its file. Only responses have a payload, from which their digest is
    computed; revisits use the digest in their header. Corrupt or truncated files raise an error.
    """
    files = filesystem.list_files(spark, folder, "*.warc.zst")
    num_files, total_bytes = files.agg(F.count("*"), F.sum("length")).first()
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, fs_path = filesystem.resolve_executor_path(path)
            with file_system.open_input_stream(
                fs_path, compression=None, buffer_size=CHUNK_BYTES
            ) as stream:
                for offset, length, record in _decompress(stream):
                    rows.append(
                        {
                            "path": path,
                            "offset": offset,
                            "length": length,
                            **_parse_record(record),
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(record)
                    ) >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    num_partitions = min(
        max(num_files, 1), task_count(spark, total_bytes or 0, 1 << 18, 64 << 20)
    )
    return files.repartition(num_partitions).mapInArrow(read_partition, RECORDS_SCHEMA)


def _decompress(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed length, content) for each frame after the optional dictionary frame."""
    buffer = stream.read(_FRAME_HEADER_BYTES)
    offset = 0
    dictionary = None
    magic, size = struct.unpack(_FRAME_HEADER, buffer)
    if magic == DICTIONARY_FRAME:
        content = stream.read(size)
        buffer = b""
        offset = _FRAME_HEADER_BYTES + size
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while buffer := buffer or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = []
        input_bytes = 0
        while not frame.eof:
            if not buffer:
                raise EOFError(f"The archive ends within the record at byte {offset}.")
            chunks.append(frame.decompress(buffer))
            input_bytes += len(buffer)
            buffer = frame.unused_data if frame.eof else stream.read(_READ_BYTES)
        yield offset, input_bytes - len(buffer), b"".join(chunks)
        offset += input_bytes - len(buffer)


def _parse_record(record: bytes) -> dict[str, Any]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    is_response = headers["warc-type"] == "response"
    payload = (
        body[: int(headers["content-length"])].partition(_BLANK_LINE)[2]
        if is_response
        else None
    )
    header_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": _digest(payload) if is_response else header_digest,
        "payload": payload,
    }


def build_capture_index(records: DataFrame) -> DataFrame:
    """Build an index of responses and revisits, dropping payloads and resolving each revisit to its response.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to (the response's page id), and the record's
    path, offset and length. If a revisit's response is missing from `records`, its size and `refers_to` are null.
    """
    captures = records.filter(F.col("record_type").isin("response", "revisit"))
    with_sizes = captures.withColumn(
        "own_bytes", F.octet_length("payload").cast("bigint")
    )
    index = materialize(with_sizes.drop("payload", "url"))
    responses = index.filter(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    targets = responses.agg(
        F.max("page_id").alias("refers_to"), F.max("own_bytes").alias("original_bytes")
    )
    revisited = targets.join(
        index.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = lookup_join(index, materialize(revisited), ["refers_to_record"])
    size = F.coalesce("own_bytes", "original_bytes").alias("payload_bytes")
    return resolved.select(
        "page_id",
        size,
        "payload_digest",
        "record_type",
        "refers_to",
        "path",
        "offset",
        "length",
    )
