"""Allow and block URLs by pattern rules that are found through an index.

A rule is a host and the beginning of a path, in which ``*`` stands for any
text; it fits its host and all subdomains.  Every rule is filed under the
rarest of the whole tokens that each fitting URL must hold.  A URL fetches the
rules filed under its own tokens and runs the regular expressions of only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Labels of the host (``.com``) and the path's segments that end in a slash (``/en``)."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("."), t))
    parts = F.split(path, "/")
    whole = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    return F.array_distinct(F.concat(labels, F.transform(whole, lambda t: F.concat(F.lit("/"), t))))


def _pattern(host: Column, path: Column) -> Column:
    """Regular expression over host and path; all but ``*`` is literal."""
    def literal(text: Column) -> Column:
        return F.regexp_replace(text, r"([^\p{L}\p{N}/])", r"\\$1")

    return F.concat(F.lit(r"(?s)^([^/]*\.)?"), literal(host), F.lit("(?=/|$)"), F.regexp_replace(literal(path), r"\\\*", ".*"))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Add to each rule its regular expression and ``token``, the rarest of its tokens among the URLs."""
    rules = rules.select("host", "path", "verdict", F.concat("host", "path").alias("rule"))
    held = rules.withColumn("token", F.explode(F.filter(_tokens(F.col("host"), F.col("path")), lambda t: ~(t.startswith("/") & t.contains("*")))))
    seen = (
        urls.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
        .join(held.select("token").distinct(), "token", "left_semi")
        .groupBy("token").agg(F.count("*").alias("n"))
    )
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"]
    return (
        held.join(seen, "token", "left").groupBy("rule", "host", "path", "verdict").agg(rarest.alias("token"))
        .select("rule", "verdict", "token", _pattern(F.col("host"), F.col("path")).alias("pattern"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to every page; input columns of these names are replaced.

    ``rules`` holds host, path and verdict.  The longest fitting rule decides;
    of equally long ones the first in text order.  Without one, rule is null and
    the page is allowed.  Each distinct URL is judged once; a null URL has an
    empty host and path.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    key = F.coalesce("url", F.lit(""))
    urls = pages.select(key.alias("_url")).distinct().select("_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
    index = index_rules(rules, urls)
    address = F.concat("host", "path")
    fits = (
        urls.withColumn("token", F.explode(_tokens(F.col("host"), F.col("path"))))
        .join(index, "token")
        .where(F.regexp(address, F.col("pattern")))
        .groupBy("_url")
        .agg(F.min(F.struct(-F.length("rule"), "rule", "verdict")).alias("best"))
        .select("_url", "best.rule", "best.verdict")
    )
    return (
        pages.withColumn("_url", key).join(fits, "_url", "left").drop("_url")
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "verdict": F.coalesce("verdict", F.lit(DEFAULT_VERDICT))})
    )
