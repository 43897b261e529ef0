"""Allow or block pages using host and path rules and a URL blocklist of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bloom import BITS_PER_KEY, BloomFilter
from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.operators.frames import union_all
from feedlake.operators.joins import salted_lookup
from feedlake.scratch import materialize
from feedlake.session import configure_session

HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# User info, a leading "www.", a trailing dot and default ports are ignored when comparing hosts.
HOST_STRIP_PATTERN = r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the authority after the first ``://`` and lowercase its ASCII letters; empty if there is none."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, fragment, tracking parameters and host parts matching ``HOST_STRIP_PATTERN``. Path
    segments are percent-decoded, empty and dot segments are resolved, and the remaining parameters are sorted.
    """

    def decode_segment(segment: Column) -> Column:
        decoded = F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
        return F.when(~decoded.rlike("[/?#%�]"), decoded).otherwise(segment)

    def resolve_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
        child = F.array_append(segments, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), segments)
            .otherwise(child)
        )

    host = F.nullif(F.regexp_replace(url_host(url), HOST_STRIP_PATTERN, ""), F.lit(""))
    segments = F.aggregate(
        F.transform(F.split(url_path(url), "/"), decode_segment),
        F.array().cast("array<string>"),
        resolve_segment,
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        host, F.lit("/"), F.concat_ws("?", F.array_join(segments, "/"), query)
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is
    blocked when its canonical URL matches that of a ``url`` in the blocklist. Only pages that pass a
    Bloom filter of the blocklist are shuffled for the exact join that removes false positives.

    Each input row is returned once, including duplicates, and either table may be empty. A URL that
    is null or has no host never matches, whether it is in ``pages`` or in ``blocklist``.
    """
    configure_session(pages.sparkSession)
    blocked_urls = blocklist.select(
        canonical_url(F.col("url")).alias("canonical_url")
    ).distinct()
    blocked_urls = materialize(blocked_urls, "blocklist").dropna()
    bloom = BloomFilter.of(blocked_urls, "canonical_url", bits_per_key)

    page_url = F.col(url_col)
    # The generator prevents predicate pushdown from copying the whole expression into each filter below.
    parsed = stash_columns(
        pages,
        host=url_host(page_url),
        path=url_path(page_url),
        canonical_url=F.explode(F.array(canonical_url(page_url))),
    )
    probed = bloom.probe(parsed, "canonical_url", "possible")
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked = salted_lookup(
        probed.filter("possible"), blocklist_lookup, ["canonical_url"], "left"
    )
    flagged = union_all([probed.filter("NOT possible"), checked]).fillna(
        {"listed": False}
    )

    rule = F.lit(None).cast("string")
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for candidate in sorted(
        rules, key=lambda r: (len(r.name), r.verdict == "block", r.name)
    ):
        matches = candidate.fits(F.col("host"), F.col("path"))
        rule = F.when(matches, candidate.name).otherwise(rule)
        verdict = F.when(matches, candidate.verdict).otherwise(verdict)
    classified = flagged.withColumns({"rule": rule, "verdict": verdict})
    return restore_columns(
        classified, pages, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_PATH_QUERY, group)
