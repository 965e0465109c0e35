"""Judging urls by pattern rules that are found through their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.split(F.translate(text, UPPER, LOWER), "[^a-z0-9]+"))


def host_path_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules ``(host/path, verdict)`` as a rule table for :func:`judge_urls`.

    A rule fits its host and all subdomains if the url's path starts with the rule's.
    Its literal tokens are the whole words that every fitting url must hold; a path that
    stops inside a word doesn't promise that word.
    """
    rows = []
    for rule, verdict in rules:
        whole = rule if not re.search(r"[A-Za-z0-9]\Z", rule) or "/" not in rule else re.sub(r"[A-Za-z0-9]+\Z", "", rule)
        words = sorted(set(re.findall("[a-z0-9]+", whole.translate(str.maketrans(UPPER, LOWER))))) or [""]
        pattern = r"\A(?:[^/]*\.)?" + re.sub(r"([^A-Za-z0-9/])", r"\\\1", rule)
        rows.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(pattern).alias("pattern"),
                F.lit(verdict).alias("verdict"),
                F.array(*map(F.lit, words)).alias("tokens"),
            )
        )
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``rule, pattern, verdict, tokens``: the pattern is a regular expression
    over host and path joined, and each token is a word (of a-z and 0-9) without which it cannot match; the
    empty token stands for "none known" and makes the rule a candidate for every url.

    Each rule is indexed under the one of its tokens that fewest distinct urls hold.  The
    tokens of a url fetch its candidate rules by an equi-join, only those run their
    pattern, and the longest fitting rule wins (ties: the greater text).  Urls without a
    fitting rule, NULL urls and urls without ``://`` get rule NULL and ``default``.  Repeated
    urls are judged once; every row of ``pages`` is kept.
    """
    parsed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    sites = parsed.where("host != ''").select(F.concat("host", "path").alias("site")).distinct()
    held = sites.select("site", F.explode(F.array_union(_tokens(F.col("site")), F.array(F.lit("")))).alias("token"))
    wanted = rules.select("rule", "pattern", F.col("verdict").alias("ruled"), F.explode("tokens").alias("token"))
    frequency = held.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (
        wanted.join(frequency, "token", "left")
        .groupBy("rule", "pattern", "ruled")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    fits = held.join(index, "token").where(F.regexp_like("site", F.col("pattern")))
    best = fits.groupBy("site").agg(
        F.max(F.struct(F.length("rule").alias("n"), "rule", "ruled")).alias("best")
    ).select(F.col("site").alias("judged_site"), "best")
    judged = parsed.join(best, F.concat(parsed["host"], parsed["path"]) == best["judged_site"], "left")
    return judged.select(
        *[parsed[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        parsed["host"],
        parsed["path"],
        F.col("best.rule").alias("rule"),
        F.coalesce("best.ruled", F.lit(default)).alias("verdict"),
    )
