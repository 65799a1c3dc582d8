"""Operators joining the link graph to the page address table
(node_id, url, host, first_seen)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.urls import host_key, url_normal_form
from rankflow.operators.graph import vertices


def node_hosts(url_ids: DataFrame) -> DataFrame:
    """Site key per node id, only for nodes that have one: (node, host)."""
    return (
        url_ids.select(F.col("node_id").alias("node"), host_key(F.col("host")).alias("host"))
        .where(F.col("host").isNotNull())
    )


def host_link_graph(edges: DataFrame, url_ids: DataFrame) -> DataFrame:
    """Links between sites: (src_host, dst_host, link_count).

    Edges are first pre-aggregated per page pair, which shrinks both joins to
    one row per distinct pair; the host table is joined on each end.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m"))
    hosts = node_hosts(url_ids)
    s = hosts.select(F.col("node").alias("src"), F.col("host").alias("src_host"))
    d = hosts.select(F.col("node").alias("dst"), F.col("host").alias("dst_host"))
    return (
        pairs.join(s, "src")
        .join(d, "dst")
        .groupBy("src_host", "dst_host")
        .agg(F.sum("_m").cast("long").alias("link_count"))
    )


def attach_urls(ranked: DataFrame, url_ids: DataFrame) -> DataFrame:
    """Add each node's stored url (null when unknown)."""
    u = url_ids.select(F.col("node_id").alias("node"), "url")
    return ranked.join(u, "node", "left")


def with_hosts(ranks: DataFrame, url_ids: DataFrame) -> DataFrame:
    """Scores of nodes with a site key: (host, node, score)."""
    return ranks.join(node_hosts(url_ids), "node").select("host", "node", "score")


def url_aliases(url_ids: DataFrame) -> DataFrame:
    """Normal forms shared by several node ids: (url, node_ids, id_count).

    One aggregation per normal form; the set of ids is built with a map-side
    partial step, so repeated rows collapse before the shuffle.
    """
    forms = url_ids.where(F.col("url").isNotNull()).select(url_normal_form(F.col("url")).alias("url"), "node_id")
    return (
        forms.groupBy("url")
        .agg(F.array_sort(F.collect_set("node_id")).alias("node_ids"))
        .select("url", "node_ids", F.size("node_ids").cast("long").alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


def unlinked_urls(url_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Address rows whose node takes no part in any edge: (node_id, url)."""
    nodes = vertices(edges).select(F.col("node").alias("node_id"))
    return url_ids.join(nodes, "node_id", "left_anti").select("node_id", "url")


def host_link_locality(edges: DataFrame, url_ids: DataFrame) -> DataFrame:
    """Per site: links out of its pages, how many stay on the site, and that share.

    Columns: host, out_links, internal_links, internal_share. Only edges whose
    both ends have a site key count, as in the host link graph.
    """
    hosts = host_link_graph(edges, url_ids)
    return (
        hosts.groupBy(F.col("src_host").alias("host"))
        .agg(
            F.sum("link_count").cast("long").alias("out_links"),
            F.sum(F.when(F.col("src_host") == F.col("dst_host"), F.col("link_count")).otherwise(F.lit(0)))
            .cast("long")
            .alias("internal_links"),
        )
        .select("host", "out_links", "internal_links", (F.col("internal_links") / F.col("out_links")).alias("internal_share"))
    )
