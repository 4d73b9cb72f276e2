"""Parsing of raw discussion messages, which consist of a header, body, quoted lines and signature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions import arrays, text
from fitloom.functions.base import ColumnLike, let

SIGNATURE_LINE = "-- "
QUOTE_MARK = ">"


def parse_message(raw_text: ColumnLike) -> Column:
    """Parse a message into a struct of `body` (excluding quoted lines), `quoted_lines` (a count) and `has_signature`.

    The header ends at the first empty line, or spans the whole message if there is none. The signature starts at the
    first `SIGNATURE_LINE` after the header. Leading and trailing empty lines are stripped from the body.
    """

    def strip_header(lines: Column) -> Column:
        return F.slice(
            lines,
            F.coalesce(arrays.index_of(lines, ""), F.size(lines)) + 2,
            F.size(lines),
        )

    def parse_body(lines: Column) -> Column:
        signature_index = arrays.index_of(lines, SIGNATURE_LINE)
        content_lines = F.slice(lines, 1, F.coalesce(signature_index, F.size(lines)))
        unquoted_lines = F.filter(
            content_lines, lambda line: ~line.startswith(QUOTE_MARK)
        )
        return F.struct(
            F.btrim(F.array_join(unquoted_lines, "\n"), F.lit("\n")).alias("body"),
            F.coalesce(F.size(content_lines) - F.size(unquoted_lines), F.lit(0)).alias(
                "quoted_lines"
            ),
            signature_index.isNotNull().alias("has_signature"),
        )

    return let(let(text.lines(raw_text), strip_header), parse_body)
