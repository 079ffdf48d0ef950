"""Judging page URLs by rules and by path templates learnt from them.

Rules judge the pages they fit. All pages then form one tree of path templates per host:
segments that few of the host's pages have at their depth become wildcards, branches whose blocked share does not differ from their
host's are merged, and a template is rejected if blocked pages are at least one half of its
pages with a rule, after smoothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Host and path that a page must lie under, and the verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Every tree is this deep, and deeper while the host's pages that go on outweigh the smoothing.
DEPTH = 2
# A segment stays literal if it holds this share of the host's pages that reach its depth.
LEAST_SHARE = 0.01
# Pages' worth of weight that the branch above has in a template's purity.
SMOOTHING = 10.0
REJECT = 0.5


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[tuple[str, str, str], ...], result: int | None = None) -> Column:
    """Name of the longest rule that fits a row's host and path, or one of its parts."""
    fitted = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0] + r[1])):
        host, path, _ = rule
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith(
            "path", F.lit(path)
        )
        fitted = F.when(fits, host + path if result is None else rule[result]).otherwise(fitted)
    return fitted


def _levels(pages: DataFrame) -> DataFrame:
    """Per host, ``_levels``: for each depth of its tree, the segments that stay literal.

    At most 100 segments of a level hold the share that they need, so a host's row stays small.
    """
    segments = pages.select("host", F.posexplode("_segments").alias("depth", "segment"))
    counts = segments.groupBy("host", "depth", "segment").agg(F.count("*").alias("n"))
    reached = counts.groupBy("host", "depth").agg(F.sum("n").alias("pages"))
    reached = reached.where((F.col("depth") < DEPTH) | (F.col("pages") >= SMOOTHING))
    literal = F.when(F.col("n") >= LEAST_SHARE * F.col("pages"), F.col("segment"))
    levels = counts.join(reached, ["host", "depth"]).groupBy("host", "depth")
    levels = levels.agg(F.collect_list(literal).alias("segments"))
    in_order = F.array_sort(F.collect_list(F.struct("depth", "segments")))
    return levels.groupBy("host").agg(F.transform(in_order, lambda x: x["segments"]).alias("_levels"))


def _templates(pages: DataFrame) -> DataFrame:
    """``pages`` with template, its host's path template."""
    # Numbers vary from page to page wherever they stand.
    segments = F.transform(
        F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.regexp_replace(s, r"\d+", "*")
    )
    pages = pages.withColumn("_segments", segments)
    # A page has as many parts in its template as its path and its host's tree have levels.
    named = F.zip_with(
        "_segments",
        "_levels",
        lambda s, level: F.when(s.isNotNull() & level.isNotNull(), F.when(F.array_contains(level, s), s).otherwise("*")),
    )
    template = F.concat(F.lit("/"), F.coalesce(F.array_join(named, "/"), F.lit("")))
    placed = pages.join(_levels(pages), "host", "left").withColumn("template", template)
    return placed.drop("_segments", "_levels")


def _with_share(nodes: DataFrame, n: str, name: str) -> DataFrame:
    """``nodes`` with the smoothed share of blocked pages among the ``n`` of a template.

    Templates that do not differ from their host count as one.
    """
    host = Window.partitionBy("host")
    above = F.sum("blocked").over(host) / (F.sum(n).over(host) + SMOOTHING)
    some = F.greatest(F.col(n), F.lit(1))
    spread = F.sqrt(F.col("_above") * (1 - F.col("_above")) / some)
    alike = F.abs(F.col("blocked") / some - F.col("_above")) <= 2 * spread
    branch = Window.partitionBy("host", "_alike", F.when(~F.col("_alike"), F.col("template")))
    share = (F.sum("blocked").over(branch) + SMOOTHING * F.col("_above")) / (F.sum(n).over(branch) + SMOOTHING)
    return (
        nodes.withColumn("_above", above).withColumn("_alike", alike).withColumn(name, share).drop("_above", "_alike")
    )


def template_purity(pages: DataFrame) -> DataFrame:
    """Columns host, template and purity, the smoothed share of blocked pages.

    ``pages`` has host, template and label. The share is that of the pages with a label; in
    templates without any, all pages of the host count, those without a label as not blocked.
    """
    nodes = pages.groupBy("host", "template").agg(
        F.count("*").alias("n"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == "block").alias("blocked"),
    )
    shares = _with_share(_with_share(nodes, "n", "of_all"), "labelled", "of_labelled")
    purity = F.when(F.col("labelled") > 0, F.col("of_labelled")).otherwise(F.col("of_all"))
    return shares.select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: tuple = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``key``, host, path, rule, verdict, template and purity.

    The longest fitting rule decides, where any fits; else the purity of the page's template
    does. A rule fits its host and all subdomains if the path starts with the rule's. A url
    that is null or has no ``://`` has an empty host and path and no rule. Repeated rows are
    each judged.
    """
    parts = pages.select(
        F.col(key).alias("_page"),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    )
    labelled = parts.withColumns({"rule": fitting_rule(rules), "label": fitting_rule(rules, 2)})
    placed = _templates(labelled)
    learnt = F.when(F.col("purity") >= REJECT, "block").otherwise("allow")
    return placed.join(template_purity(placed), ["host", "template"]).select(
        F.col("_page").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("label", learnt).alias("verdict"),
        "template",
        "purity",
    )
