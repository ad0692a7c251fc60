"""The URL filter: splitting, rules, and what the template tree learns from them."""

from __future__ import annotations

import pytest

from heliocast.llm.url_templates import judge_urls, template_shares

URLS = {
    # url: (host, path, rule, verdict)
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/at/all": ("", "", None, "allow"),
    "https://Sub.Example.ORG/es/1?x=/de/": ("sub.example.org", "/es/1", "example.org/es/", "block"),
    "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "https://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://org/x": ("org", "/x", "org/", "allow"),
    "//a://b.com/de/://x": ("b.com", "/de/://x", "com/de/", "block"),
    "http://É.com/fr/\n/a?b": ("É.com", "/fr/\n/a", "com/fr/", "allow"),
}


def test_hosts_paths_and_rules(spark):
    rows = [(i, url, "x", 0.5) for i, url in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, share double")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect())
    assert got == sorted([(i, *want) for i, want in enumerate(URLS.values())] * 2)
    assert judge_urls(pages.limit(0)).count() == 0


def test_templates_follow_their_labels(spark):
    """On one host, articles are allowed and offers blocked; all have names of their own."""
    rules = [("shop.test", f"/{kind}/{letter}", verdict) for kind, verdict in
             (("articles", "allow"), ("offers", "block")) for letter in "abcdefgh"]
    urls = [f"https://shop.test/{kind}/{letter}{word}-{n}" for kind in ("articles", "offers")
            for letter in "abcdefghij" for word in ("x", "yy", "zzz") for n in range(10)]
    urls += [f"https://other.test/{n}" for n in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, rules).where("rule IS NULL").collect()
    assert len(got) == 2 * 2 * 3 * 10 + 50
    assert {(r.path.split("/")[1], r.verdict) for r in got if r.host == "shop.test"} == {
        ("articles", "allow"), ("offers", "block")}
    assert {r.verdict for r in got if r.host == "other.test"} == {"allow"}


def test_shares_by_hand(spark):
    """One host: /a has 30 of 30 blocked, /b 0 of 30, /c no label; five rare names share a branch."""
    rows = [("h", "a", 1)] * 30 + [("h", "b", 0)] * 30 + [("h", "c", None)] * 20
    rows += [("h", f"rare{i}", None) for i in range(5)]
    examples = spark.createDataFrame(rows, "host string, template string, blocked int")
    got = {r.template: (r.n, r.share) for r in template_shares(examples, levels=1).collect()}
    overall = 31 / 62
    host = (30 + 4 * overall) / 64
    assert got["a"] == (30, pytest.approx((30 + 4 * host) / 34))
    assert got["b"] == (30, pytest.approx(4 * host / 34))
    assert got["c"] == (20, pytest.approx(host))
    assert got["rare3"] == (1, pytest.approx(host))
