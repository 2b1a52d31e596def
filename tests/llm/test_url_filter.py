import random
import re

import pytest

from panelkit.llm.url_filter import (
    SITE_RULES, SPAM_RULES, UrlRule, filter_urls, rules_from_table, site_rule, split_url, word_rule,
)

# Made-up addresses.
CASES = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.NET/de/?q=/en/": ("example.net", "/de/", "net/", "block"),
    "https://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
    "https://badexample.com/de/x": ("badexample.com", "/de/x", None, "allow"),
    "http://w.org/fr/": ("w.org", "/fr/", "org/fr/", "allow"),
    "http://www.free-bets.example.com/en/2": ("www.free-bets.example.com", "/en/2", None, "block"),
    "http://net": ("net", "", None, "allow"),
    "example.net/en/1": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(u, "kept", "clash") for u in CASES], "url string, rank string, verdict string")
    found = filter_urls(pages, SITE_RULES + SPAM_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == CASES
    assert filter_urls(pages.limit(0), SITE_RULES).count() == 0


def test_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(2)
    names = ["a", "bet", "win", "news", "shop", "x1"]  # made up, as are the addresses
    def host():
        return ".".join(rng.choice(names) + rng.choice(["", "-" + rng.choice(names)]) for _ in range(rng.randrange(1, 4)))
    urls = [f"http://{host()}/{'/'.join(rng.choices(names, k=rng.randrange(3)))}" for _ in range(600)]
    rules = [site_rule(rng.choice(["allow", "block"]), f"{host()}/{rng.choice(['', *names])}") for _ in range(150)]
    rules += [word_rule("block", "bet", "win"), word_rule("block", "shop"), UrlRule("block", r".*//", (), 0, "empty part"),
              UrlRule("block", r"[^/]*/$", (), 1, "front page")]
    expected = {}
    for url in urls:
        address = "".join(split_url(url))
        fitting = [(-r.weight, i) for i, r in enumerate(rules) if re.compile(r.pattern, re.S).match(address)]
        best = rules[min(fitting)[1]] if fitting else None
        expected[url] = (best.name, best.verdict) if best else (None, "allow")
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == expected
    assert len({v for v in expected.values()}) > 10
    assert filter_urls(spark.createDataFrame([(urls[0],)], "url string"), rules[-1:]).count() == 1


def test_rules_from_a_table_judge_as_those_in_code(spark):
    rows = [(r.verdict, "site", r.name, 1) for r in SITE_RULES] + [("block", "words", "-".join(r.tokens), 2) for r in SPAM_RULES]
    rows += [rows[0], (None, "site", "org/", 3), ("block", None, "org/", 3), ("block", "site", None, 3), ("block", "site", "", 3),
             ("block", "other", "org/", 3)]
    table = spark.createDataFrame(rows, "verdict string, kind string, value string, weight int").repartition(3)
    rules = rules_from_table(table)
    assert len(rules) == len(SITE_RULES) + len(SPAM_RULES)
    pages = spark.createDataFrame([(u,) for u in CASES], "url string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()} == CASES
    assert rules_from_table(table.limit(0)) == []
    with pytest.raises(ValueError):
        rules_from_table(table, most=5)


def test_allow_comes_first_for_one_site(spark):
    table = spark.createDataFrame([("block", "site", "a.example/"), ("allow", "site", "a.example/")], "verdict string, kind string, value string")
    found = filter_urls(spark.createDataFrame([("http://a.example/x",)], "url string"), rules_from_table(table), default="block")
    assert found.first().verdict == "allow"


def test_tables_may_name_hosts_in_any_form(spark):
    # made-up hosts
    rows = [("block", "site", "Shop.Example"), ("block", "words", "Big.Sale"), ("block", "words", "(")]
    rules = rules_from_table(spark.createDataFrame(rows, "verdict string, kind string, value string"))
    expected = {"http://shop.example": "block", "http://a.shop.example/x": "block", "http://shop.examples/": "allow",
                "http://big.sale/": "block", "http://bigxsale/": "allow"}
    pages = spark.createDataFrame([(u,) for u in expected], "url string")
    assert {r.url: r.verdict for r in filter_urls(pages, rules).collect()} == expected
