"""Judging page addresses by host rules and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of these terms in an address is enough to block it.
STRICT_TERMS = (
    "adult", "bestiality", "bondage", "bukkake", "camgirl", "camgirls", "casino", "casinos", "erotic", "erotica",
    "escort", "escorts", "fetish", "gambling", "hardcore", "hentai", "hookup", "malware", "milf", "naked", "nsfw",
    "nude", "nudes", "phishing", "porn", "porno", "pornography", "sex", "sexcam", "sexy", "spam", "strip", "striptease",
    "viagra", "warez", "webcam-girls", "xxx",
)
# Two different ones of these are needed.
SOFT_TERMS = (
    "ads", "affiliate", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "credit", "dating", "deal",
    "deals", "discount", "download", "earn", "farm", "free", "hot", "jackpot", "keygen", "loan", "loans", "money",
    "payday", "pharmacy", "pill", "pills", "poker", "popup", "prize", "promo", "serial", "slots", "torrent", "track",
    "tracker", "win", "winner",
)
WEIGHTS = {**dict.fromkeys(STRICT_TERMS, 2), **dict.fromkeys(SOFT_TERMS, 1)}
BLOCK_WEIGHT = 2

# (verdict, host and path): a rule covers its host with all subdomains, below its path.
Rule = tuple[str, str]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), CAPITALS, SMALL), F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(verdict, rule) of the longest rule that covers the address, else null."""
    found = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        own_host, slash, own_path = rule.partition("/")
        covers = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        found = F.when(covers, value) if found is None else found.when(covers, value)
    return found if found is not None else F.lit(None).cast("struct<verdict:string,rule:string>")


def vocabulary_weight(weights: dict[str, int]):
    """A column function: the summed weight of the different terms in an address.

    An Aho-Corasick automaton finds all terms in one pass; a term counts only
    between characters that are neither letters nor digits.
    """

    @F.pandas_udf("int")
    def weigh(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def weight(url: str | None) -> int:
            text = (url or "").lower()
            found = set()
            for end, term in automaton.iter(text):
                start = end - len(term)
                if (start < 0 or not text[start].isalnum()) and not text[end + 1 : end + 2].isalnum():
                    found.add(term)
            return sum(weights[t] for t in found)

        for urls in parts:
            yield urls.map(weight).astype("int32")

    return weigh


def judge_urls(pages: DataFrame, rules: list[Rule], weights: dict[str, int] | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (``allow`` or ``block``), weight.

    The longest fitting rule decides; without one, the vocabulary blocks an
    address from a weight of two: one strict term or two different soft ones.
    A null or empty address is allowed.  Repeated rows are each judged.
    """
    host, path = host_and_path(F.col("url"))
    found = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    found = found.withColumns({"host": host, "path": path, "weight": vocabulary_weight(weights or WEIGHTS)("url")})
    found = found.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when(F.col("weight") >= BLOCK_WEIGHT, "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", by_terms).alias("verdict"), "weight")
