"""CSV and TSV files: reading, writing, schema validation and type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from fitloom.functions import parsing
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read delimited files with a header row. If no schema is given, it is inferred in an extra pass."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        str(path), schema=schema, sep=separator, inferSchema=schema is None
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", mode: str = "errorifexists"
) -> None:
    """Write delimited files with a header row and no index column, formatted so that values round-trip losslessly."""
    doubles = {
        name: parsing.format_decimal(df[f"`{name}`"])
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.withColumns(doubles).write.options(**_CSV_OPTIONS, **_TIMESTAMP_FORMATS).csv(
        str(path), mode=mode, sep=separator
    )


def _fields() -> Column:
    """Split `line_text` into fields, on tabs for .txt files and on commas otherwise."""
    tsv_fields, csv_fields = (
        parsing.split_fields("line_text", separator) for separator in "\t,"
    )
    return F.when(F.col("file_name").endswith(".txt"), tsv_fields).otherwise(csv_fields)


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & (F.col("line_text") != "")).withColumn(
        "fields", _fields()
    )


def validate_records(lines: DataFrame, schema: str) -> DataFrame:
    """Parse (file_name, line_no, line_text) rows into the columns of `schema`.

    Headers and empty lines are skipped, and empty fields become null. Invalid lines are retained, with nulls in all
    schema columns and the first validation error in `reason`.
    """
    fields = StructType.fromDDL(schema).fields
    raw_cols = {
        field.name: _field_text(position, field)
        for position, field in enumerate(fields)
    }
    parsed = _data_lines(lines).withColumns(
        {field.name: _parse_field(raw_cols[field.name], field) for field in fields}
    )

    field_count = F.size("fields")
    reason = F.when(F.col("fields").isNull(), "broken quoting")
    reason = reason.when(
        field_count != len(fields),
        F.format_string(f"%d fields instead of {len(fields)}", field_count),
    )
    for field in fields:
        is_invalid = raw_cols[field.name].isNotNull() & F.col(field.name).isNull()
        reason = reason.when(
            is_invalid, f"{field.name} is not a valid {field.dataType.simpleString()}"
        )

    values = [
        F.when(F.col("reason").isNull(), F.col(field.name)).alias(field.name)
        for field in fields
    ]
    return parsed.withColumn("reason", reason).select(
        "file_name", "line_no", "line_text", "reason", *values
    )


def _field_text(position: int, field: StructField) -> Column:
    text = F.get("fields", position)
    return F.nullif(
        text if isinstance(field.dataType, StringType) else F.trim(text), F.lit("")
    )


def _parse_field(text: Column, field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return text
        case IntegralType():
            return parsing.parse_integer(text, field.dataType.simpleString())
        case DoubleType():
            return parsing.parse_decimal(text)
        case DateType():
            return parsing.parse_date(text)
    raise ValueError(
        f"Cannot validate {field.name} of type {field.dataType.simpleString()}."
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Profile each file's columns in a single pass: name, narrowest type, row count and missing value count.

    Lines whose field count differs from their file's header are ignored.
    """
    headers = materialize(
        lines.filter(F.col("line_no") == 1).select(
            "file_name", _fields().alias("names")
        )
    )
    cells = _data_lines(lines).select(
        "file_name",
        F.size("fields").alias("width"),
        F.posexplode_outer("fields").alias("column_index", "text"),
    )
    text = F.trim("text")
    is_integer = parsing.parse_integer(text).isNotNull()
    is_decimal = parsing.matches(text, parsing.DECIMAL)
    cell_type = (
        F.when(is_integer, "bigint")
        .when(is_decimal, "double")
        .when(text != "", "string")
    )
    # The type names happen to sort from narrowest to widest, so max() picks the type that fits every value.
    profiles = cells.groupBy("file_name", "width", "column_index").agg(
        F.max(cell_type).alias("inferred_type"),
        F.count("*").alias("row_count"),
        F.count_if(text == "").alias("missing_count"),
    )

    columns = headers.select(
        "file_name",
        F.size("names").alias("width"),
        F.posexplode("names").alias("column_index", "column_name"),
    )
    profiled = lookup_join(
        columns, materialize(profiles), ["file_name", "width", "column_index"]
    )
    return profiled.fillna(
        {"inferred_type": "string", "row_count": 0, "missing_count": 0}
    ).select(
        "file_name",
        "column_index",
        F.replace("column_name", F.lit(" ")).alias("column_name"),
        "inferred_type",
        "row_count",
        "missing_count",
    )


def parse_numeric_records(lines: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Parse data lines with exactly one comma-separated number per pattern into named double columns; drop the rest."""
    is_record = (F.col("line_no") > 1) & parsing.matches(
        "line_text", ",".join(patterns.values())
    )
    fields = F.split("line_text", ",")
    numeric_cols = [
        F.get(fields, position).try_cast("double").alias(name)
        for position, name in enumerate(patterns)
    ]
    return lines.filter(is_record).select("file_name", "line_no", *numeric_cols)
