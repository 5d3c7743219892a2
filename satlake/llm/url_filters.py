"""URL filters: judge urls by the longest rule that fits their host and path.

A url stands for a few expressions: its host and parent domains, each with the
directories its path passes through.  Expressions and rules meet in a join on
a short prefix of their digest; the full digest and the rule's path confirm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satlake.llm.text import stage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest_columns(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, 8).alias("short"), F.substring(digest, 9, 56).alias("rest")]


def _directory(path: Column) -> Column:
    """``path`` up to and with its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host`` (fits the host and all subdomains), ``path`` (fits
    paths that start with it) and ``verdict`` (``allow`` or ``block``).  The
    rule with the most characters wins, then the one with the longer host; of equal rules
    ``block`` wins.  Without a rule, ``rule`` is null and the verdict is
    ``default``; so are urls that are null or have no ``://``.  Repeated rows
    are all judged; an empty rule table gives every url the default; columns
    with the name of an added one are replaced.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url_col}))
    split = pages.select("*", url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rules = rules.where("host is not null and path like '/%'").select(
        F.translate("host", CAPITALS, SMALL).alias("host"), "path", "verdict")
    # Longer expressions than any rule has cannot match, so they are not made.
    labels, depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    parts, steps = F.split("host", r"\."), F.split("path", "/")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
                          lambda n: F.array_join(F.slice(parts, -n, n), "."))
    directories = F.transform(F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit((depth or 2) - 1))),
                              lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    expressions = (split.select("host", "path").where("host != '' and path like '/%'").distinct()
                   .select("*", F.explode(domains).alias("_domain"))
                   .select("*", F.explode(directories).alias("_directory"))
                   .select("host", "path", *_digest_columns(F.concat("_domain", "_directory"))))
    known = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_chars"), F.col("path").alias("rule_path"), "verdict",
        *_digest_columns(F.concat("host", _directory(F.col("path")))))
    # Two digests of one length are equal if one starts with the other; an equality would become part of the join's key.
    fits = expressions.alias("e").join(known.alias("k"), F.expr(
        "e.short = k.short and startswith(e.rest, k.rest) and startswith(e.path, k.rule_path)"))
    rank = F.struct(F.length("rule"), "host_chars", "verdict")
    best = stage(fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")), "url-verdicts")
    return split.join(best, ["host", "path"], "left").select(
        *(split[c] for c in pages.columns), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
