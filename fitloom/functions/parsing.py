"""Strict conversions between text and numbers, dates or delimited fields. Malformed text becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column, let
from fitloom.functions.scalars import finite_or_null

INTEGER = r"[+-]?[0-9]+"
DECIMAL = rf"{INTEGER}(?:\.[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches the regex `pattern`."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: ColumnLike, integer_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `integer_type`. Return null on overflow."""
    return F.when(matches(text, INTEGER), column(text).try_cast(integer_type))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse ASCII digits with an optional sign and fractional part as a double."""
    return F.when(
        matches(text, DECIMAL), finite_or_null(column(text).try_cast("double"))
    )


def format_decimal(value: ColumnLike) -> Column:
    """Format a double without scientific notation so that it round-trips exactly through `parse_decimal`."""
    text = column(value).cast("string")
    digits = F.regexp_replace(text, r"[-.]|E.*", "")
    decimal_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    padded = F.rpad(digits, F.greatest(decimal_pos + 1, F.length(digits)), "0")
    large = F.concat(
        F.left(padded, decimal_pos), F.lit("."), F.substr(padded, decimal_pos + 1)
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    expanded = F.concat(
        F.regexp_extract(text, "^-?", 0),
        F.when(decimal_pos > 0, large).otherwise(small),
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def parse_date(text: ColumnLike) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(matches(text, ISO_DATE), column(text).try_cast("date"))


def parse_month(text: ColumnLike) -> Column:
    """Parse a month in strict yyyy-MM format and return its first day."""
    return parse_date(F.concat(column(text), F.lit("-01")))


def split_fields(line: ColumnLike, separator: str) -> Column:
    """Split a delimited line into fields. Return null if a quoted field is not closed properly.

    Double-quoted fields may contain the separator, and quotes inside them are escaped by doubling. Spark's CSV parser
    silently repairs malformed quoting, which would hide the lines that validation needs to quarantine.
    """
    line = column(line)
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'\G({QUOTED_FIELD}|(?!")[^{escaped_sep}]*+){escaped_sep}'
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    parsed = let(
        raw_fields,
        lambda fields: F.when(
            F.array_join(fields, separator) == line, _unquote_fields(fields)
        ),
    )
    return F.when(line.contains('"'), parsed).otherwise(F.split(line, escaped_sep))


def _unquote_fields(fields: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(fields, unquote)
