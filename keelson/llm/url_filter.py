"""Verdicts on urls by pattern rules.

Every rule names literal tokens that a fitting url must hold.  The rule is
indexed under the one of them that the fewest urls hold; a url's tokens fetch
its candidate rules, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A pattern on host and path; of several that fit a url, the highest rank wins."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def host_rule(name: str, verdict: str) -> UrlRule:
    """Rule ``host/path`` for a host, its subdomains and all paths that begin so; longer ones outrank shorter ones.

    The path's last token is only used if a separator ends it.
    """
    host, slash, path = name.partition("/")
    tokens = re.split(_TOKEN, f"{host}/{path}".lower())[:-1] if slash else re.split(_TOKEN, host.lower())
    pattern = rf"(?s)\A(?:[^/]*\.)?{re.escape(host)}{'(?=/|$)' if not slash else re.escape(slash + path)}"
    return UrlRule(name, pattern, tuple(t for t in tokens if t), verdict, 1_000_000 + len(name))


#: Pages that hold no prose worth training on: word in the path, and what may follow it.
PAGE_RULES = tuple(
    UrlRule(f"page:{word}", rf"(?si)/{word}(?:[/._-]|$)", (word,), "block", 1)
    for word in ("login", "logout", "signup", "register", "cart", "checkout", "captcha", "casino", "porn", "xxx", "viagra")
)

HOST_RULES = (
    host_rule("net/", "block"),
    host_rule("example.net/en/", "allow"),
    host_rule("example.com/de/", "block"),
    host_rule("org/fr/", "allow"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://`` or for null."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row; ``rule`` is null where none fits.

    Rows with equal ids are judged each by its own url.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    words = F.array_distinct(F.split(F.lower(F.concat("host", F.lit(" "), "path")), _TOKEN))
    tokens = urls.select("host", "path").distinct().select("host", "path", F.explode(words).alias("token"))
    wanted = sorted({t for r in rules for t in r.tokens})
    held = {r["token"]: r["count"] for r in tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()}
    index = [(min(r.tokens, key=lambda t: (held.get(t, 0), t)), r.name, r.pattern, r.verdict, r.rank) for r in rules]
    index = pages.sparkSession.createDataFrame(index, "token string, rule string, pattern string, verdict string, rank int")
    fits = tokens.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    judged = urls.join(best, ["host", "path"], "left")
    return judged.select(id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Allow or block every page by host rules, and the rest by what kind of page it is."""
    judged = judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), HOST_RULES + PAGE_RULES)
    return judged.withColumn("rule", F.when(~F.startswith("rule", F.lit("page:")), F.col("rule")))
