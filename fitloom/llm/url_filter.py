"""URL filtering with a small set of site-level rules and an arbitrarily large blocklist.

Joining a crawl with a large blocklist would shuffle the entire crawl. Instead, a Bloom filter of the blocklist rules
out nearly all pages without a shuffle. Only the candidate matches are hash joined with the blocklist to remove false
positives, so the verdicts are exact regardless of the filter's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.bloom import MAX_BYTES, BlockedBloomFilter
from fitloom.llm.urls import canonical, extract_host, extract_path
from fitloom.operators.frames.joins import lookup_join
from fitloom.runtime import materialize

MAX_RULES = 1_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, restricted to the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True, eq=False)
class UrlFilter:
    """A filter combining `rules`, a blocklist of distinct canonical URLs (`listed`) and its Bloom filter."""

    rules: Sequence[Rule]
    listed: DataFrame
    bloom: BlockedBloomFilter

    @classmethod
    def of(
        cls,
        block_list: DataFrame,
        rules: Sequence[Rule] = (),
        bits_per_url: float = 16,
        max_bytes: int = MAX_BYTES,
    ) -> UrlFilter:
        """Build a filter from the `url` column. Schemes are optional; nulls, blanks and duplicates are ignored."""
        if len(rules) > MAX_RULES:
            raise ValueError(
                f"Rules are part of the query plan; {MAX_RULES} are the limit."
            )
        entry = F.trim("url")
        url = F.when(entry.rlike(r"^[^/?#]*://"), entry).otherwise(
            F.concat(F.lit("://"), entry)
        )
        blocked_urls = materialize(
            block_list.select(canonical(url).alias("canonical")).distinct()
        ).dropna()
        return cls(
            rules,
            blocked_urls,
            BlockedBloomFilter.of(blocked_urls, "canonical", bits_per_url, max_bytes),
        )

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return (page_id, host, path, rule, verdict, canonical, listed) for each (page_id, url) row.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked if
        it is on the blocklist. A null URL or one without `://` has an empty host and path and is allowed. URLs are
        never truncated, null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces
        empty output.
        """
        parts = {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "canonical": canonical("url"),
        }
        parsed = pages.select(
            "page_id", *[part.alias(name) for name, part in parts.items()]
        )
        probed = materialize(
            parsed.withColumn("possible", self.bloom.may_contain("canonical"))
        )

        # Aggregate by URL so that each one is joined only once, regardless of how many pages share it.
        candidates = probed.filter("possible")
        url_counts = candidates.groupBy("canonical").agg(F.count("*").alias("pages"))
        matches = materialize(
            url_counts.join(self.listed.hint("shuffle_hash"), "canonical", "left_semi")
        )
        joined = lookup_join(candidates, matches, ["canonical"], frequency="pages")
        all_pages = joined.unionByName(
            probed.filter(~F.col("possible")), allowMissingColumns=True
        )

        is_listed = F.col("pages").isNotNull()
        matched_rule = F.col("ruling")
        verdict = F.coalesce(
            matched_rule["verdict"], F.when(is_listed, "block").otherwise("allow")
        )
        return all_pages.withColumn(
            "ruling", self._ruling(F.col("host"), F.col("path"))
        ).select(
            "page_id",
            "host",
            "path",
            matched_rule["rule"].alias("rule"),
            verdict.alias("verdict"),
            "canonical",
            is_listed.alias("listed"),
        )

    def _ruling(self, host: Column, path: Column) -> Column:
        case_expr = F.when(
            F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
        )
        for rule in sorted(
            self.rules,
            key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule)),
        ):
            result = F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            )
            case_expr = case_expr.when(rule.fits(host, path), result)
        return case_expr
