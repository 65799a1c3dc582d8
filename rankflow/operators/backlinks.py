"""What points to a page: its in-links, where they come from, and what they call it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.operators.urls import attach_urls, node_hosts

#: The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def anchor_text(anchor: Column) -> Column:
    """The anchor in lower case without outer white space; null if nothing is left."""
    text = F.lower(F.btrim(anchor, F.lit(WHITE_SPACE)))
    return F.when(text != "", text)


def top_anchors(links: DataFrame) -> DataFrame:
    """The most frequent anchor text of each linked page, ties to the smallest: (node, top_anchor).

    links: dst and anchor. Equal texts are counted before they meet at their
    page, so a page that most links point to is no burden to one task.
    """
    texts = links.select(F.col("dst").alias("node"), anchor_text(F.col("anchor")).alias("text")).where("text IS NOT NULL")
    counts = texts.groupBy("node", "text").agg((-F.count(F.lit(1))).alias("rarity"))
    return counts.groupBy("node").agg(F.min(F.struct("rarity", "text"))["text"].alias("top_anchor"))


def backlink_counts(links: DataFrame, url_ids: DataFrame) -> DataFrame:
    """How many links, pages and sites point to each page: (node, in_links, linking_pages, linking_hosts).

    links: src and dst; self-links count. Pages without a site key add no site.
    """
    pages = links.groupBy(F.col("dst").alias("node"), "src").agg(F.count(F.lit(1)).alias("n"))
    hosts = node_hosts(url_ids).groupBy(F.col("node").alias("src")).agg(F.min("host").alias("host"))
    sites = pages.join(hosts, "src", "left").groupBy("node", "host")
    sites = sites.agg(F.sum("n").alias("links"), F.count(F.lit(1)).alias("pages"))
    return sites.groupBy("node").agg(
        F.sum("links").alias("in_links"),
        F.sum("pages").alias("linking_pages"),
        F.count("host").alias("linking_hosts"),
    )


def backlink_report(links: DataFrame, url_ids: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per linked page: node, url, score, the counts above and top_anchor.

    links: src, dst and anchor, one row a link; ranks: node and score.
    """
    counts = backlink_counts(links, url_ids).join(ranks, "node", "left").join(top_anchors(links), "node", "left")
    return attach_urls(counts, url_ids).select(
        "node", "url", "score", "in_links", "linking_pages", "linking_hosts", "top_anchor"
    )


def anchor_terms(links: DataFrame) -> DataFrame:
    """The words that links use for each page: (term, node, link_count).

    links: dst and anchor, one row a link. Words are runs of letters, marks and
    digits of any script, each in lower case. A link counts once for a word,
    however often it holds it.
    """
    words = F.regexp_extract_all("anchor", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    terms = links.select(F.explode(F.array_distinct(F.transform(words, F.lower))).alias("term"), F.col("dst").alias("node"))
    return terms.groupBy("term", "node").agg(F.count(F.lit(1)).alias("link_count"))
