"""Column expressions for URL parsing and canonicalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike

# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)^(?:utm_\w+|ref|fbclid|gclid|msclkid)(?:=|\z)"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"


def _extract_part(url: ColumnLike, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def extract_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if `://` is missing."""
    return F.translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: ColumnLike) -> Column:
    """Extract the raw path, from the end of the host up to `?` or `#`. Empty if `://` is missing."""
    return _extract_part(url, 2)


def canonical(url: ColumnLike) -> Column:
    """Normalise a URL to `host/path?query`, or return null if it has no host.

    Strips the scheme, user info, `www.`, the host's trailing dot, ports 80 and 443, the fragment and tracking
    parameters. Percent-decodes the path, resolves empty, `.` and `..` segments, and sorts the remaining parameters.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    params = F.filter(
        F.split(_extract_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.concat(
        host,
        F.lit("/"),
        F.concat_ws(
            "?", F.array_join(_resolve_path_segments(extract_path(url)), "/"), query
        ),
    )


def _resolve_path_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    # Escape `+` first: the decoder assumes form encoding, where it means a space, but in a path it is literal.
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    segments = F.array_remove(F.array_remove(F.split(decoded, "/"), ""), ".")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)
