"""URL filter: rules for hosts and paths, and path templates for what no rule covers.

A template is a path in which variable parts are wildcards. For each host, a
tree of templates grows one path segment at a time. Common segments become
branches of their own, and rare ones share the wildcard branch. Branches that
hold alike shares of rejected pages are merged. Pages with a known verdict then
tell how pure each template is.

Most hosts have few pages with a known verdict, or none. So a second tree is
grown for all hosts together, and what it says about a path is where the host's
own tree starts from.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.scratch import staged

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Stands for all hosts together; no host can have this name.
ALL_HOSTS = "/"
WILDCARD = "*"


class Rule(NamedTuple):
    """Says what happens to urls of a host and its subdomains whose path begins with `path`."""

    host: str
    path: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path; both are empty for null and without ://."""
    host, path = (F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and whether it allows; else null.

    Of equally long rules the one with the longer host counts.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def _differ(known: Column, rejected: Column, known2: Column, rejected2: Column, apart: float) -> Column:
    """Whether two shares of rejected pages are more than so many standard errors apart."""
    share = F.try_divide(rejected + rejected2, known + known2)
    gap = F.try_divide(rejected, known) - F.try_divide(rejected2, known2)
    error = share * (1 - share) * (F.try_divide(F.lit(1.0), known) + F.try_divide(F.lit(1.0), known2))
    return F.coalesce(gap * gap > apart * apart * error, F.lit(False))


def _branches(paths: DataFrame, level: int, common: float, least: int, apart: float) -> DataFrame:
    """The segments at one level that do not belong to the wildcard, and the branch of each."""
    sums = [F.sum(c).alias(c) for c in ("n", "known", "rejected")]
    segment = F.col("segments")[level].alias("segment")
    below = paths.where(F.size("segments") > level).groupBy("host", "template", segment).agg(*sums)
    whole = below.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "known", "rejected")])
    often = below.where(F.col("n") >= least).join(whole, ["host", "template"]).where(F.col("n") >= common * F.col("all_n"))
    rest = F.col("all_known") - F.col("known"), F.col("all_rejected") - F.col("rejected")
    own = often.where(_differ(F.col("known"), F.col("rejected"), *rest, apart))
    # At most 1 / common segments of a template are left here.
    node = Window.partitionBy("host", "template")
    in_order = node.orderBy(F.col("rejected") / F.col("known"), "segment")
    before = F.lag("known").over(in_order), F.lag("rejected").over(in_order)
    own = own.withColumn("starts", _differ(F.col("known"), F.col("rejected"), *before, apart).cast("int"))
    own = own.withColumn("group", F.sum("starts").over(in_order))
    names = F.collect_list("segment").over(Window.partitionBy("host", "template", "group"))
    return own.select("host", "template", "segment", F.array_join(F.array_sort(names), "|").alias("branch"))


def grow_templates(paths: DataFrame, depth: int = 8, common: float = 0.02, least: int = 10, apart: float = 3.0) -> DataFrame:
    """Give each path its template in the tree of its host.

    paths: host, segments (an array), n (its pages), known (those with a known
    verdict) and rejected. A segment may be a branch of its own if it has `least`
    pages and a share of `common` of those at its place. Shares of rejected pages
    differ if they are `apart` standard errors apart. Segments after the first
    `depth` do not divide a template any more. Adds `template`, an array.
    """
    paths = staged(paths.withColumn("template", F.array().cast("array<string>")), "paths")
    deepest = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(deepest, depth)):
        branches = _branches(paths, level, common, least, apart)
        more = paths.withColumn("segment", F.get("segments", F.lit(level)))
        branch = F.when(F.col("segment").isNotNull(), F.array(F.coalesce("branch", F.lit(WILDCARD)))).otherwise(F.array())
        grown = more.join(branches, ["host", "template", "segment"], "left")
        paths = staged(grown.select(*[c for c in paths.columns if c != "template"], F.concat("template", branch).alias("template")), "paths")
    return paths


def template_purity(paths: DataFrame, strength: float = 5.0) -> DataFrame:
    """How much the pages of each template are rejected, smoothed by those above it in the tree.

    Each node's share counts as if `strength` more pages had the share of the node
    above. The share above the root is left open: a template's own is then
    `fixed + open * share`. Returns host, template, fixed and open.
    """
    leaves = paths.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("rejected").alias("rejected"))
    leaves = staged(leaves, "templates")
    prefixes = leaves.select("*", F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level"))
    prefixes = prefixes.withColumn("node", F.slice("template", F.lit(1), F.col("level")))
    nodes = prefixes.groupBy("host", "node").agg(F.sum("known").alias("of"), F.sum("rejected").alias("bad"))
    above = prefixes.select("host", "template", "level", "node").join(nodes, ["host", "node"])
    line = above.groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("level", "of", "bad"))).alias("line"))
    start = F.struct(F.lit(0.0).alias("fixed"), F.lit(1.0).alias("open"))

    def step(so_far, node):
        total = node["of"] + strength
        fixed = (node["bad"] + strength * so_far["fixed"]) / total
        return F.struct(fixed.alias("fixed"), (strength * so_far["open"] / total).alias("open"))

    return line.select("host", "template", F.aggregate("line", start, step).alias("share")).select("host", "template", "share.*")


def judge_urls(pages: DataFrame, rules: list[Rule], limit: float = 0.5, **tree) -> DataFrame:
    """Allow or block pages by their urls.

    pages: url and any other columns, which stay. The longest rule that fits
    decides. Pages without one are blocked if more than `limit` of the pages of
    their template are rejected, judged by the pages that rules decide; see
    `grow_templates` for the options of the tree. Repeated urls count each time.

    Adds host, path, rule (its host and path, else null), verdict (allow or
    block), template and rejected, the smoothed share. Null urls and those without
    :// have an empty host and path, and are judged like all pages together if no
    others share these. Without any decided page all others are allowed. An empty
    table gives no rows.
    """
    own = F.struct(*pages.columns).alias("own")
    host, path = host_and_path(F.col("url"))
    parted = pages.select(own, host.alias("host"), path.alias("path"))
    judged = parted.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))

    allow = F.col("found.allow")
    counts = F.count(F.lit(1)).alias("n"), F.count(allow).alias("known"), F.count_if(~allow).alias("rejected")
    paths = judged.groupBy("host", "segments").agg(*counts)
    everywhere = judged.groupBy(F.lit(ALL_HOSTS).alias("host"), "segments").agg(*counts)
    paths = grow_templates(paths.unionByName(everywhere), **tree)
    purity = template_purity(paths)

    shares = paths.join(purity, ["host", "template"]).select("host", "segments", "template", "fixed", "open")
    usual = shares.where(F.col("host") == ALL_HOSTS).select("segments", (F.col("fixed") + F.col("open") * limit).alias("usual"))
    shares = shares.where(F.col("host") != ALL_HOSTS).join(usual, "segments")
    shares = shares.select("host", "segments", "template", (F.col("fixed") + F.col("open") * F.col("usual")).alias("rejected"))
    blocked = F.coalesce(~allow, F.col("rejected") > limit)
    return judged.join(shares, ["host", "segments"]).select(
        "own.*",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "rejected",
    )
