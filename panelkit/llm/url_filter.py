"""Filter URLs by many pattern rules without trying them all on each URL.

Each rule is filed under the rarest of the literal tokens that any URL it fits must contain. The
tokens of a URL then fetch the few rules that may fit, and only those run their regular expressions.
Rules without such a token are tried on every URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.columns import with_text_columns
from panelkit.sources.tables import read_table

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a regular expression over ``host + path``; ``tokens`` are in every URL it fits.

    ``name`` is what a verdict reports; longer ``weight`` wins over shorter.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int
    name: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains and a path prefix, such as ``example.net/en/``; without a slash, for the whole host."""
    host, slash, path = site.partition("/")
    host, end = host.lower(), "" if slash else "(?:/|$)"
    # the path's last token may be the beginning of a longer one in a URL
    whole = TOKEN.findall(path.lower() if path.endswith("/") else path.lower().rpartition("/")[0])
    return UrlRule(verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}{end}", (*TOKEN.findall(host), *whole),
                   len(site), site)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for hosts with a label that starts with these words, joined by hyphens."""
    return UrlRule(verdict, rf"(?:[^/]*\.)?{re.escape('-'.join(words).lower())}(?:[-.][^/]*)?(?:/.*)?$",
                   tuple(TOKEN.findall("-".join(words).lower())), 0)


SITE_RULES = [site_rule("block", "net/"), site_rule("allow", "example.net/en/"),
              site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/")]

# Names of hosts that sell or advertise rather than inform.
SPAM_RULES = [word_rule("block", *name.split("-")) for name in [
    "casino-win", "free-bets", "cheap-pills", "spam-farm", "ads-track", "adult-x", "casino", "porn", "xxx", "viagra", "payday-loans"]]


def rules_from_table(table: DataFrame, most: int = 100_000) -> list[UrlRule]:
    """Rules from rows of (verdict, kind, value), such as ``block, site, example.com/de/`` or ``block, words, free-bets``.

    Of two verdicts on one value, allow comes first. Rows with a null or empty cell or of another kind are no rules;
    repeated ones count once, and other columns are ignored. The rules travel with every task, so a table of more than
    ``most`` of them is an error.
    """
    found = (table.where("verdict <> '' AND kind IN ('site', 'words') AND value <> ''").select("kind", "value", "verdict")
             .distinct().orderBy("kind", "value", "verdict").limit(most + 1).collect())
    if len(found) > most:
        raise ValueError(f"more than {most} URL rules")
    return [site_rule(r.verdict, r.value) if r.kind == "site" else word_rule(r.verdict, *r.value.split("-")) for r in found]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both are empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def token_counts(urls: DataFrame, tokens: set[str], url: str = "url") -> dict[str, int]:
    """In how many URLs each of the rules' tokens occurs; the answer is no longer than the rules."""
    if not tokens:
        return {}
    wanted = urls.sparkSession.createDataFrame(pa.table({"token": sorted(tokens)}))
    words = urls.select(F.explode(F.array_distinct(F.split(F.lower(url), "[^a-z0-9]+"))).alias("token"))
    # as long as the list of rules
    found = words.join(F.broadcast(wanted), "token", "left_semi").groupBy("token").count()
    return {r["token"]: r["count"] for r in found.collect()}


def filter_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    The rule of greatest weight decides, the first listed at a tie; its name is in ``rule`` (null for
    unnamed ones). URLs that no rule fits, null and malformed ones get ``default``.
    """
    seen = token_counts(pages, {t for r in rules for t in r.tokens}, url)
    filed: dict[str, list[tuple[int, UrlRule]]] = defaultdict(list)
    for i, r in enumerate(rules):
        filed[min(r.tokens, key=lambda t: (seen.get(t, 0), t), default="")].append((i, r))

    def make() -> Callable[[pa.Array], list]:
        compiled = cache(lambda pattern: re.compile(pattern, re.S))  # only rules that a URL fetches are compiled

        def judge(address: str | None) -> tuple[str, str, str | None, str]:
            host, path = split_url(address)
            near = [c for t in {"", *TOKEN.findall(f"{host}{path}".lower())} for c in filed.get(t, ())]
            near.sort(key=lambda c: (-c[1].weight, c[0]))
            best = next((r for _, r in near if compiled(r.pattern).match(host + path)), None)
            return host, path, best and best.name, best.verdict if best else default

        def judge_all(urls: pa.Array) -> list:
            rows = [judge(u.as_py()) for u in urls]
            return [pa.array(values, pa.string()) for values in zip(*rows, strict=True)]

        return judge_all

    return with_text_columns(pages, "host string, path string, rule string, verdict string", make, url)


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page, by site rules first and then by names of spam hosts."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES + SPAM_RULES).select("page_id", "host", "path", "rule", "verdict")
