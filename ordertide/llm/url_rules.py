"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A rule names a host and the beginning of a path, and holds for the host and its
subdomains.  Each distinct URL target is expanded into the host suffixes and
path prefixes that a rule could name; expressions meet rules in an equi-join on
short hash prefixes, and a full digest confirms the match.  Only targets are
expanded, so a page that many rows link to is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import Workspace, free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# After the first "://": the host up to "/", "?", "#" or the end, then the path up to "?", "#" or the end.
TARGET = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HASH_PREFIX = 8


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, TARGET, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path as written; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, TARGET, 2), F.lit(""))


def _suffixes(host: Column, labels: list[int]) -> Column:
    """The last n labels of ``host`` for each n of ``labels`` that it has."""
    parts = F.split(host, r"\.")
    fitting = F.filter(F.lit(labels), lambda n: n <= F.size(parts))
    return F.transform(fitting, lambda n: F.array_join(F.slice(parts, -n, n), "."))


def _prefixes(path: Column, lengths: list[int]) -> Column:
    """The first n characters of ``path`` for each n of ``lengths`` that it has."""
    return F.transform(F.filter(F.lit(lengths), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (or null) and its ``verdict`` (else ``default``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule wins;
    of equally long ones the one with the longer host, and ``block`` over ``allow``
    for a rule given twice.  Rules with a null or empty host are ignored, a null
    path counts as empty.  Every input row gives one row.  Columns of ``pages``
    with the names of new columns are replaced.
    """
    work = Workspace(pages.sparkSession, "url_rules")
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                         "verdict").where("rule_host != ''")
    labels, lengths = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))), F.collect_set(F.length("rule_path"))).first()
    # A line break keeps host and path apart, so "ne" with path "t" is not "net".
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    rules = (rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat("rule_host", "rule_path").alias("rule"), F.length("rule_host").alias("host_length"), "verdict",
                     digest(F.col("rule_host"), F.col("rule_path")).alias("digest"))
             .withColumn("short", F.substring("digest", 1, HASH_PREFIX)))

    target, suffix = F.concat("host", "path"), free_name(pages, "suffix")
    wanted = (pages.select("host", "path").where("host != ''").distinct()
              .withColumn(suffix, F.explode(_suffixes(F.col("host"), sorted(labels))))
              .withColumn("prefix", F.explode(_prefixes(F.col("path"), sorted(lengths))))
              .select(target.alias("target"), digest(F.col(suffix), F.col("prefix")).alias("full"))
              .withColumn("short", F.substring("full", 1, HASH_PREFIX)))
    fitting = wanted.join(rules, "short").where("full = digest")
    strongest = F.max(F.struct(F.length("rule").alias("n"), "host_length", "rule", "verdict")).alias("best")
    decided = work.save(fitting.groupBy("target").agg(strongest).select("target", "best.rule", "best.verdict"), "decided")
    key = free_name(pages, "target")
    return (pages.withColumn(key, target).join(decided.withColumnRenamed("target", key), key, "left").drop(key)
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
