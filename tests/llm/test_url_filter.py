"""Tests for URL parsing, rule matching, canonicalization and the Bloom filter. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlake.llm.bloom import BloomFilter
from feedlake.llm.url_filter import UrlRule, canonical_url, filter_urls
from tests.llm.corpus import add_conflicting_columns
from tests.support import to_multiset, make_df, to_tuples

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def make_urls(spark, urls):
    return make_df(spark, "url string", zip(urls))


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://M.Example.NET/en/A?b=/#c",
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://Ü@planet:80?to=http://a.net/", "Ü@planet:80", "", None, "allow"),
        ("x://a.org/fr/\nlisted", "a.org", "/fr/\nlisted", "org/fr/", "allow"),
        ("x://a.org/de/listed", "a.org", "/de/listed", None, "block"),
        ("x://a.org/de/listed", "a.org", "/de/listed", None, "block"),
        ("x://a.com/" + "é/" * 5000, "a.com", "/" + "é/" * 5000, None, "allow"),
    ]
    pages = add_conflicting_columns(
        make_urls(spark, [row[0] for row in expected]),
        "host",
        "possible",
        "listed",
        "count",
    )
    blocklist = make_urls(
        spark,
        [None, "", "https://a.org/fr/\nlisted", *["https://www.a.org/de/listed/"] * 2],
    )
    result_df = filter_urls(pages, blocklist, RULES)
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    assert set(to_tuples(result_df.select("possible", "count"))) == {
        ("possible", "count")
    }


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [UrlRule("block", "com", "/ab"), UrlRule("allow", "a.com")]
    for ordered in (rules, rules[::-1]):
        assert (
            filter_urls(
                make_urls(spark, ["x://a.com/abc"]), make_urls(spark, []), ordered
            )
            .first()
            .verdict
            == "block"
        )
    assert filter_urls(make_urls(spark, []), make_urls(spark, []), rules).count() == 0


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user:pw@WWW.Example.com.:443/a//./x/../%62/?utm_source=x&z=1&a=2#top": "example.com/a/b?a=2&z=1",
        "http://example.com:8080/../A+b%2Fc%zz?ref=x": "example.com:8080/A+b%2Fc%zz",
        "http://example.com/a%2Fb/%FF?reference=1": "example.com/a%2Fb/%FF?reference=1",
        "http://example.com": "example.com/",
        "file:///etc": None,
    }
    assert (
        dict(
            to_tuples(
                make_urls(spark, expected).select("url", canonical_url(F.col("url")))
            )
        )
        == expected
    )


@pytest.mark.parametrize("bits_per_key, least, most", [(16, 0, 0.003), (2, 0.5, 1)])
def test_bloom_filter_has_no_false_negatives_and_join_removes_false_positives(
    spark, bits_per_key, least, most
):
    pages = spark.range(30_000).selectExpr("id", "'http://example.com/' || id AS url")
    blocklist = pages.filter("id % 3 = 0")
    probed_df = BloomFilter.of(blocklist, "url", bits_per_key).probe(
        pages, "url", "possible"
    )
    confusion_matrix = to_multiset(probed_df.selectExpr("id % 3 = 0", "possible"))
    assert (
        confusion_matrix[True, True] == 10_000
        and least <= confusion_matrix[False, True] / 20_000 <= most
    )
    result_df = filter_urls(pages, blocklist, bits_per_key=bits_per_key)
    assert to_multiset(result_df.selectExpr("id % 3 = 0", "verdict")) == {
        (True, "block"): 10_000,
        (False, "allow"): 20_000,
    }
