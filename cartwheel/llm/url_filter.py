"""URL admission by host and path rules and a weighted vocabulary.

A rule names a host with all its subdomains and a path prefix; the longest
matching rule decides.  Where no rule matches, one pass of an Aho-Corasick
automaton over the URL counts vocabulary terms that stand between word
boundaries: one strict term, or several different soft terms, block it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that block a URL on their own.
STRICT = ("porn", "xxx", "adult", "casino", "viagra", "escort", "hentai", "sexcam", "cialis", "warez", "malware",
          "spam")
# Terms that block a URL when enough different ones occur together.
SOFT = ("cheap", "pills", "ads", "track", "win", "bet", "betting", "poker", "slots", "loan", "loans", "free",
        "click", "prize", "bonus", "dating", "hot", "girls", "sex", "torrent", "crack", "keygen", "replica",
        "pharmacy", "lottery", "jackpot")
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matches(rule: str, host: Column, path: Column) -> Column:
    name, _, prefix = rule.partition("/")
    return ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def term_hits(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Numbers of different strict and soft terms in `url` that no letter or digit touches."""
    text = (url or "").lower()
    hits: tuple[set[str], set[str]] = (set(), set())
    for end, (term, is_strict) in _automaton(strict, soft).iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
            hits[0 if is_strict else 1].add(term)
    return len(hits[0]), len(hits[1])


def filter_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
                strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, soft_limit: int = 2) -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `verdict`, `strict_hits` and `soft_hits`.

    `rule` is the longest matching rule or null; `verdict` is that rule's, or
    else `block` on one strict or `soft_limit` different soft terms, and `allow`
    otherwise.  A null URL, or one without `://`, has an empty host and path,
    matches no rule and is judged by its terms alone.  Columns of `pages` with
    the names of new ones are replaced.
    """

    @F.pandas_udf("struct<strict:int,soft:int>")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            yield pd.DataFrame([term_hits(u, strict, soft) for u in batch], columns=["strict", "soft"])

    host, path = url_host(F.col(url)), url_path(F.col(url))
    ordered = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    rule = F.coalesce(*[F.when(_matches(name, host, path), F.lit(name)) for name, _ in ordered], F.lit(None).cast("string"))
    by_rule = F.coalesce(*[F.when(_matches(name, host, path), F.lit(said)) for name, said in ordered],
                         F.lit(None).cast("string"))
    found = hits(F.col(url))
    judged = pages.withColumns({"host": host, "path": path, "rule": rule, "_said": by_rule, "_hits": found})
    blocked = (F.col("_hits.strict") > 0) | (F.col("_hits.soft") >= soft_limit)
    return judged.withColumns({
        "verdict": F.coalesce("_said", F.when(blocked, "block").otherwise("allow")),
        "strict_hits": F.col("_hits.strict"), "soft_hits": F.col("_hits.soft"),
    }).drop("_said", "_hits")
