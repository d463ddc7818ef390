"""Allow and block rules for urls, by host and path.

A rule names a host and a path that ends in a slash, and fits every url whose host is that host or one
below it and whose path starts with that path. Of several fitting rules the longest decides.

Urls and rules meet in one equi-join, however many rules there are: each address is expanded into the
suffixes of its host combined with the leading folders of its path, and each such expression is looked
up by the first 32 bits of its digest. The full digest then confirms the match. Only SQL functions
are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8
#: Up to so many rules, some 100 MB, are broadcast; with more, Spark joins as it sees fit.
BROADCAST_RULES = 500_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty if it is null or has no ``://``.

    The host ends at the first slash, question mark or number sign, with its letters A to Z in lower
    case; a port or user name stays part of it. The path ends at the first question mark or number sign.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, "[.]"))


def _folders(path: Column) -> Column:
    """The number of leading folders of a path: one for each slash."""
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def expressions(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """Every host suffix joined with every leading folder of the path, as far as rules can reach."""
    labels = F.sequence(F.lit(1), F.least(_labels(host), F.lit(most_labels)))
    folders = F.slice(F.sequence(F.lit(0), F.least(_folders(path), F.lit(most_folders))), 2, most_folders)
    suffixes = F.transform(labels, lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    starts = F.transform(folders, lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/")))
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.concat(suffix, start))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row, in place of columns so named.

    ``rules`` has ``host``, ``path`` and ``verdict``. Where no rule fits, ``rule`` is null and the verdict
    is ``default``; so it is for null urls and those without a host. If two equal rules differ in their
    verdict, the one later in the alphabet holds. Repeated rows stay, and an empty table gives an empty one.

    Each different address is expanded and looked up once, so a page or host that holds most of the rows
    costs no more than any other.
    """
    host, path = url_parts(F.col(url))
    rows = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    listed = rules.select(F.concat("host", "path").alias("rule"), "verdict", _labels(F.col("host")).alias("labels"),
                          _folders(F.col("path")).alias("folders"))
    most_labels, most_folders, n = listed.agg(F.max("labels"), F.max("folders"), F.count("rule")).first()
    digest = F.sha2(F.col("rule"), 256)
    listed = listed.select(digest.alias("full"), F.substr(digest, F.lit(1), F.lit(PREFIX_DIGITS)).alias("prefix"), "rule", "verdict")
    if n <= BROADCAST_RULES:
        listed = F.broadcast(listed)
    asked = (rows.select("host", "path").distinct()
             .select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), most_labels or 1, most_folders or 1)).alias("expression"))
             .withColumn("digest", F.sha2("expression", 256))
             .withColumn("prefix", F.substr("digest", F.lit(1), F.lit(PREFIX_DIGITS))))
    longest = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("longest")
    decided = asked.join(listed, "prefix").where(F.col("digest") == F.col("full")).groupBy("host", "path").agg(longest)
    return rows.join(decided, ["host", "path"], "left").select(
        *[c for c in rows.columns], F.col("longest.rule").alias("rule"), F.coalesce("longest.verdict", F.lit(default)).alias("verdict"))
