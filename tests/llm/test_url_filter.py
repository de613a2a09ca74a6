"""The URL filter against the rules and the list applied one by one; all URLs are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.llm.url_filter import bloom_filter, canonical_url, judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged(spark, urls, listed=(), **options):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    unwanted = spark.createDataFrame([(u,) for u in listed], "url string")
    rows = judge_urls(pages, unwanted, RULES, **options).select("page.page_id", "host", "path", "rule", "verdict").collect()
    assert len(rows) == len(urls)
    return [tuple(r)[1:] for r in sorted(rows)]


def test_rules_and_parts(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "HTTPS://WWW.Example.NET/en/1?q=/de/#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://b.org/fr/?x=http://c.net/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://É.com?a/b": ("É.com", "", None, "allow"),
        "://#": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, list(cases)) == list(cases.values())


def test_listed_pages_in_any_spelling(spark):
    listed = ["http://bad.com/a/?b=2&a=1", None, "no url", "http://bad.com/a/?b=2&a=1", "http://x.net/en"]
    urls = ["https://www.bad.com:443/a?a=1&utm_source=feed&b=2#top", "http://bad.com/a", "http://bad.com/A?a=1&b=2",
            "http://x.net/en", "http://bad.com/a/?b=2&a=1", "http://bad.com/a/?b=2&a=1"]
    assert [r[-1] for r in judged(spark, urls, listed)] == ["block", "allow", "allow", "block", "block", "block"]


def test_a_full_filter_changes_nothing(spark):
    """One block for a thousand URLs lets every page through to the join."""
    listed = [f"http://bad.com/{i}" for i in range(0, 2000, 2)]
    urls = [f"http://bad.com/{i}/" for i in range(2000)]
    expected = [("bad.com", f"/{i}/", None, "allow" if i % 2 else "block") for i in range(2000)]
    assert judged(spark, urls, listed, max_blocks=1) == expected
    assert judged(spark, urls, listed) == expected


def test_the_filter_rules_most_others_out(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    blocks = bloom_filter(keys)
    assert blocks.shape == (625, 8)
    share = sum(bin(int(w)).count("1") for w in blocks.ravel()) / (64 * blocks.size)
    assert 0.3 < share < 0.5  # so that about one in a thousand others passes


def test_no_pages(spark):
    assert judged(spark, []) == []
    assert spark.range(1).select(canonical_url(F.lit("http:///x"))).first()[0] is None
