"""Jobs that process directories of delimited and plain text files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import text
from fitloom.plans.catalog import job
from fitloom.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    repartition_small_scan,
)
from fitloom.sources.delimited import infer_columns, validate_records, write_delimited
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table
from fitloom.sources.text_files import (
    read_corpus,
    read_numbered_lines,
    write_corpus,
    write_numbered_lines,
)

CAR_SCHEMA = (
    "model string, mpg double, cyl int, disp double, hp int, drat double, wt double, qsec double, "
    "vs int, am int, gear int, carb int"
)


def convert_car_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Validate the .csv and .txt car files in a directory and return every record with its `status`.

    Valid records are written to `cars_csv` and `cars_tsv` in the output directory. Invalid lines are written to
    `rejected` with their rejection reasons. A rerun overwrites all three outputs.
    """
    lines = read_numbered_lines(spark, input_dir, line_end).filter(
        F.col("file_name").rlike(r"\.(csv|txt)\z")
    )
    records = materialize(validate_records(lines, CAR_SCHEMA))
    audit_cols = ["file_name", "line_no", "line_text", "reason"]
    is_valid = F.col("reason").isNull()
    cars = records.filter(is_valid).drop(*audit_cols)
    outputs = Outputs(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(write_delimited, cars, outputs.path("cars_csv"), ",", "overwrite"),
            partial(write_delimited, cars, outputs.path("cars_tsv"), "\t", "overwrite"),
            partial(
                outputs.tables, rejected=records.filter(~is_valid).select(*audit_cols)
            ),
        ],
    )
    return records.select(
        "file_name",
        "line_no",
        F.when(is_valid, "ok").otherwise("rejected").alias("status"),
        *cars.columns,
    )


@job
def car_files_convert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the car files in `file_lines` to a landing directory, then validate and convert them."""
    landing_dir = scratch_folder(spark, "cars")
    write_numbered_lines(
        read_table(spark, data_dir, "file_lines").filter(
            F.col("file_name").startswith("cars/")
        ),
        landing_dir,
    )
    return convert_car_folder(spark, landing_dir, output_dir, line_end="\n")


def infer_folder_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column names, types and row count of every delimited file in `input_dir`."""
    return infer_columns(read_numbered_lines(spark, input_dir))


@job
def file_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names, types and row count of every delimited file in `file_lines`."""
    return infer_columns(
        repartition_small_scan(
            read_table(spark, data_dir, "file_lines"), "file_name", "line_no"
        )
    )


def count_folder_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return term counts for each text file in `input_dir`, keyed by `path` and `file_name`."""
    return read_corpus(spark, input_dir).select(
        "path", "file_name", F.inline(text.bag(text.terms("text")))
    )


@job
def corpus_folder_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `documents` as one text file per document, then count the terms in each file."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).dropna(subset=["text"])
    corpus_dir = scratch_folder(spark, "corpus")
    write_corpus(
        documents.select(
            F.format_string("%d.txt", "doc_id").alias("file_name"), "text"
        ),
        corpus_dir,
    )
    return count_folder_terms(spark, corpus_dir).drop("path")
