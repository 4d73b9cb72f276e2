"""Test file sources and table stores: lossless round trips, malformed records, reruns and failed loads."""

from datetime import date
from functools import partial

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fitloom import cli
from fitloom.operators.frames.rows import latest_per_key
from fitloom.plans.files import CAR_SCHEMA, convert_car_folder, infer_folder_schema
from fitloom.runtime import local_table, scratch_folder
from fitloom.sources import text_files
from fitloom.sources.delimited import read_delimited, validate_records
from fitloom.sources.stores import ChangeLogTable, KeyedTable

NUMBERS = "5,131,87,3.47,2.05,19.34,0,1,6,2"

# Synthetic car records, some intentionally malformed, mapped to their expected status and first two parsed fields.
CAR_LINES = {
    f'" Vela, ""GT"" ", +27.6 ,{NUMBERS}': ("ok", ' Vela, "GT" ', 27.6),
    f'"","",{NUMBERS}': ("ok", None, None),
    f"#back\\slash\ttab,12345678901.5,{NUMBERS}": (
        "ok",
        "#back\\slash\ttab",
        12345678901.5,
    ),
    f"Tiny,0.0001,{NUMBERS}": ("ok", "Tiny", 0.0001),
    f'"Open,27.6,{NUMBERS}': ("rejected", None, None),
    f"Wordy,many,{NUMBERS}": ("rejected", None, None),
    f"Long,27.6,{NUMBERS},9": ("rejected", None, None),
    f"Big,27.6,3000000000,{NUMBERS[2:]}": ("rejected", None, None),
}


def test_convert_car_folder_validates_records_and_preserves_values(spark, tmp_path):
    landing_dir = tmp_path / "landing zone+1"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "a 100%.csv").write_text("\r\n".join(["header", "", *CAR_LINES]))
    convert_car_folder(spark, str(landing_dir), str(output_dir))
    actual = sorted(
        convert_car_folder(spark, str(landing_dir), str(output_dir)).collect()
    )
    assert [row[:5] for row in actual] == [
        ("a 100%.csv", line_no, *expected_fields)
        for line_no, expected_fields in enumerate(CAR_LINES.values(), 3)
    ]

    valid_rows = sorted((row[3:] for row in actual if row.status == "ok"), key=str)
    for name, separator in (("cars_csv", ","), ("cars_tsv", "\t")):
        assert (
            sorted(
                map(
                    tuple,
                    read_delimited(
                        spark, output_dir / name, CAR_SCHEMA, separator
                    ).collect(),
                ),
                key=str,
            )
            == valid_rows
        )
    assert (
        sorted(
            (
                row[3:]
                for row in convert_car_folder(
                    spark, str(output_dir / "cars_csv")
                ).collect()
            ),
            key=str,
        )
        == valid_rows
    )
    reasons = (
        pd.read_parquet(output_dir / "rejected").sort_values("line_no").reason.tolist()
    )
    assert reasons == [
        "broken quoting",
        "mpg is not a valid double",
        "13 fields instead of 12",
        "cyl is not a valid int",
    ]


def test_validation_supports_date_and_bigint_but_not_array(spark):
    rows = [("f.csv", 2, f"2024-02-29,{2**40}"), ("f.csv", 3, "2023-02-29,1")]
    lines_df = local_table(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    assert [
        row[3:]
        for row in sorted(validate_records(lines_df, "day date, n bigint").collect())
    ] == [
        (None, date(2024, 2, 29), 2**40),
        ("day is not a valid date", None, None),
    ]
    with pytest.raises(ValueError, match="Cannot validate"):
        validate_records(lines_df, "day date, n array<int>")


def test_schema_inference_edge_cases(spark, tmp_path):
    (tmp_path / "t.txt").write_text(
        f'a b\t"c\td"\te\tf\n 1 \t{2**63}\t\t1e3\n-2\t3\t \t4\nshort\n'
    )
    (tmp_path / "only_header.csv").write_text("x\n")
    assert sorted(infer_folder_schema(spark, str(tmp_path)).collect()) == [
        ("only_header.csv", 0, "x", "string", 0, 0),
        ("t.txt", 0, "ab", "bigint", 2, 0),
        ("t.txt", 1, "c\td", "double", 2, 0),
        ("t.txt", 2, "e", "string", 2, 2),
        ("t.txt", 3, "f", "string", 2, 0),
    ]


def test_line_numbers_are_preserved_across_chunks_gaps_and_input_splits(
    spark, tmp_path
):
    lines = [
        (name, line_no, f"line {line_no}\rof {name}")
        for name in ("../é +%:.csv", "_b")
        for line_no in range(2, 90)
        if line_no % 7
    ]
    text_files.write_numbered_lines(
        local_table(spark, lines, "file_name string, line_no bigint, line_text string"),
        str(tmp_path / "files"),
        40,
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    actual_df = text_files.read_numbered_lines(
        small_split_session, tmp_path / "files", line_end="\n"
    )
    assert sorted(actual_df.filter("line_text != ''").collect()) == lines


def test_corpus_round_trip(spark, tmp_path):
    documents = [
        (f"{number}.txt", f"été {number}\r\n\nlast 😀\n") for number in range(-3, 9)
    ]
    text_files.write_corpus(
        local_table(spark, documents, "file_name string, text string"),
        str(tmp_path / "my corpus"),
        files_per_folder=5,
    )
    assert sorted(
        text_files.read_corpus(spark, tmp_path / "my corpus").drop("path").collect()
    ) == sorted(documents)


def test_upsert_rewrites_only_affected_buckets_and_recovers_from_failed_load(
    spark, tmp_path
):
    schema = "key int, version int"
    deduplicate = partial(latest_per_key, key=["key"], recency=["version"])
    table = KeyedTable(
        spark, str(tmp_path), schema, deduplicate, F.col("key"), buckets=4
    )
    failing_table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.withColumn("version", F.raise_error("lost").cast("int")),
        F.col("key"),
    )
    table.upsert(local_table(spark, [(0, 5), (1, 5), (2, 5)], schema))
    with pytest.raises(PySparkException):
        failing_table.upsert(local_table(spark, [(0, 99)], schema))
    table.upsert(local_table(spark, [(1, 4), (5, 1), (5, 2)], schema))
    table.upsert(local_table(spark, [(2, 99)], schema), load_no=1)
    assert sorted(table.read().collect()) == [(0, 5), (1, 5), (2, 5), (5, 2)]
    assert [path.rpartition("/")[2] for path in table.superseded()] == ["bucket=1"]


def test_change_log_writes_incrementally_and_compacts_on_demand(spark, tmp_path):
    schema = "key int, version int"
    table = ChangeLogTable(
        spark,
        str(tmp_path),
        schema,
        partial(latest_per_key, key=["key"], recency=["version"]),
    )
    table.upsert(local_table(spark, [(key, 5) for key in range(100)], schema))
    table.upsert(local_table(spark, [(0, 4), (1, 6), (1, 7)], schema))
    assert [
        len(pd.read_parquet(load_dir)) for load_dir in sorted(tmp_path.iterdir())
    ] == [100, 2]
    table.compact()
    table.upsert(local_table(spark, [(2, 9)], schema))
    assert [row.version for row in sorted(table.read().collect())] == [5, 7, 9] + [
        5
    ] * 97
    assert len(table.superseded()) == 2


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cli_writes_result_and_reports(spark, tiny_dir, tmp_path):
    cli.main(["flower_summary_report", tiny_dir, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "result")) == 16
    assert {
        row.column_name for row in spark.read.json(str(tmp_path / "schema")).collect()
    } >= {"flower_id", "species"}
