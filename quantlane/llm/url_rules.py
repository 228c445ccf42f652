"""Allow and block rules for urls, matched by a sort-merge range join.

A rule is a host and a path prefix, written `example.org/es/`. It fits urls on its host and all
subdomains whose path starts with its path. With the host's labels reversed, host and path make one
key, and each rule covers the interval of keys that start with its own. Urls and interval edges are
sorted together and swept once: an edge pushes its rule on the stack of rules that are open there,
or pops it and uncovers the rule around it, and each url takes the rule on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups over which the urls of one rule host are spread; each group sweeps all edges of the host.
SPREAD = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """The host, A-Z lowered: after the first `://` up to `/`, `?`, `#` or the end; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """Reversed labels and path as bytes, which sort every subdomain and subpath together."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), path).cast("binary")


def _edges(rules: DataFrame) -> DataFrame:
    """Where each rule's interval opens and closes, and which rule lies on top from there on."""
    rules = rules.select(
        F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER).alias("rule_host"),
        F.expr("substring(rule, instr(concat(rule, '/'), '/'))").alias("rule_path"),
        "rule", "verdict").filter("rule_host != ''").dropDuplicates(["rule_host", "rule_path"])
    # The rule below another one on the stack is the longest shorter rule that its path starts with.
    shorter = rules.select(
        "rule_host", "rule_path",
        F.explode(F.expr("transform(sequence(0, greatest(length(rule_path) - 1, 0)), "
                         "n -> substring(rule_path, 1, n))")).alias("around"))
    shorter = shorter.filter("around != rule_path")
    below = shorter.join(
        rules.select("rule_host", F.col("rule_path").alias("around"),
                     F.struct(F.length("rule_path").alias("size"), "rule", "verdict").alias("outer")),
        ["rule_host", "around"]).groupBy("rule_host", "rule_path").agg(F.max("outer").alias("outer"))
    nested = rules.join(below, ["rule_host", "rule_path"], "left")
    key, size = _key(F.col("rule_host"), F.col("rule_path")), F.length("rule_path")
    opened = nested.select("rule_host", key.alias("key"), size.alias("turn"),
                           F.struct("rule", "verdict").alias("top"))
    # No text contains the byte FF, so it closes an interval behind every key that the rule starts.
    closed = nested.select(
        "rule_host", F.concat(key, F.lit(b"\xff")).alias("key"), (-size).alias("turn"),
        F.struct(F.col("outer.rule").alias("rule"), F.col("outer.verdict").alias("verdict")).alias("top"))
    return opened.unionByName(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """All rows of `pages` with host, path, rule and verdict.

    `rules` has columns rule and verdict. The longest rule that fits a url decides, ties going to the
    greater text; urls that no rule fits get a null rule and the verdict `default`. A null url or one
    without `://` has an empty host and fits no rule. Equal rules count once. Input columns called
    host, path, rule or verdict are replaced; others pass through unchanged. No rules or no pages need no special care.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(url), "path": url_path(url)})
    edges = _edges(rules)
    # Each distinct address is judged once, however many pages have it.
    addresses = pages.select("host", "path").filter("host != ''").distinct()
    labels = F.split("host", r"\.", -1)
    candidates = addresses.select(
        "host", "path", F.posexplode(labels).alias("cut", "_label"), labels.alias("labels")).select(
        "host", "path", F.expr("array_join(slice(labels, cut + 1, size(labels)), '.')").alias("rule_host"))
    candidates = candidates.join(edges.select("rule_host").distinct(), "rule_host", "left_semi").select(
        "rule_host", F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).cast("int").alias("part"),
        _key(F.col("rule_host"), F.col("path")).alias("key"), F.lit(2**31 - 1).alias("turn"),
        F.lit(None).cast(edges.schema["top"].dataType).alias("top"), "host", "path")
    everywhere = edges.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    swept = candidates.unionByName(everywhere, allowMissingColumns=True).withColumn(
        "top", F.last("top", ignorenulls=True).over(
            Window.partitionBy("rule_host", "part").orderBy("key", "turn")))
    judged = swept.filter("host IS NOT NULL AND top.rule IS NOT NULL").groupBy("host", "path").agg(
        F.max(F.struct(F.length("top.rule").alias("size"), "top.rule", "top.verdict")).alias("best"))
    return pages.join(judged, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns], judged["best"]["rule"].alias("rule"),
        F.coalesce(judged["best"]["verdict"], F.lit(default)).alias("verdict"))
