"""Address rules against plain Python; all addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest

from portcullis.llm import url_rules

URLS = [
    "https://www.Example.NET/en/1", "http://example.net/EN/1", "http://example.net/en", "http://example.net", "http://example.net?x=/en/",
    "https://a.b.example.com/de/9#top", "http://notexample.com/de/1", "https://x.org/fr/?q=1", "http://org/fr/", "http://.net/", "net/x",
    "http://www.casino-win.example.com/en/", "http://casino.example.com", "http://casinos", "http://example.com/casino/", "http://my.bet",
    "http://betty.example.com/", "redirect?to=http://one.net/x://two.org/", "ftp://é.net/ü?", "://", "", None, "http://a+b.com/x.html",
    "http://aab.com/x.html", "http://shop.com/a/sale-1/z", "http://shop.com/a/sales/z", "http://line\nbreak.net/\n", "http://x.net/" + "y" * 50_000,
]
RULES = [("net/", "block", 1), ("example.net/en/", "allow", 1), ("example.com/de/", "block", 1), ("org/fr/", "allow", 1),
         ("*^casino^*", "block", 0), ("*^bet^*", "block", 0), ("a+b.com/x.html", "block", 1), ("shop.com/*/sale^", "block", 2), ("*two*", "block", 3)]


def expected(url: str | None) -> tuple:
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = []
    for rule, verdict, priority in RULES:
        if rule.startswith("*^"):
            ok = rule.strip("*^") in re.split(r"[^a-z0-9\x80-\U0010ffff]", host)
        elif rule == "shop.com/*/sale^":
            ok = host == "shop.com" and re.match(r"/.*/sale([^A-Za-z0-9]|$)", path)
        elif rule == "*two*":
            ok = "two" in host
        else:
            name, slash, start = rule.partition("/")
            ok = (host == name or host.endswith("." + name)) and path.startswith(slash + start)
        if ok:
            fits.append((-priority, -len(rule), rule, verdict))
    best = min(fits, default=None)
    return host, path, best and best[2], best and best[3]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([*RULES, RULES[0], (None, "block", 9)], "rule string, verdict string, priority int")


def test_judgements_match_plain_python(spark, rules):
    rows = [(k, url, "clash") for k, url in enumerate(URLS + URLS[:3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.found and r.found.rule, r.found and r.found.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {k: expected(url) for k, url, _ in rows}


def test_rules_are_filed_under_their_rarest_word(spark, rules):
    addresses = spark.createDataFrame([("a.example.net/en/1",), ("b.example.net/de/2",), ("example.com/de/",)], "address string")
    filed = {r.rule: r.word for r in url_rules.file_rules(addresses, rules).collect()}
    assert filed["example.net/en/"] == "en" and filed["example.com/de/"] == "com"
    assert filed["*^casino^*"] == "casino" and filed["*two*"] == "" and filed["shop.com/*/sale^"] in ("shop", "sale")


def test_no_pages_or_no_rules(spark, rules):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert url_rules.judge_urls(pages, rules.limit(0)).first().found is None
