"""Structure of a directed multigraph given as an edge table (src, dst).

Every operator is a declarative aggregate or join, so Catalyst prunes the
input to the two id columns and pushes filters into the scan. Aggregations
run a map-side partial step, which absorbs hubs: a page receiving a third of
all links sends one partial count per map task, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints: (node)."""
    return (
        edges.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("node"))
        .distinct()
    )


def _both_ends(edges: DataFrame, src_fields: str, dst_fields: str) -> DataFrame:
    """Each edge row as two rows, one per end, in a single pass over the input.

    ``src_fields``/``dst_fields`` are SQL lists of extra struct fields for the
    source and target row. Emitting both ends from one projection reads (and
    de-duplicates) the edge input once, where a union of two selects would
    compute it twice.
    """
    return edges.selectExpr(
        f"explode(array(named_struct('node', src, {src_fields}), named_struct('node', dst, {dst_fields}))) AS e"
    ).select("e.*")


def _degree(edges: DataFrame, end: str, name: str) -> DataFrame:
    """Edge rows per node at one end, with 0 for every other endpoint.

    One aggregation over both ends instead of joining a count to the vertex
    list: a single shuffle, pre-aggregated on the map side.
    """
    one, zero = ("1", "0") if end == "src" else ("0", "1")
    return (
        _both_ends(edges, f"'n', {one}", f"'n', {zero}")
        .groupBy("node")
        .agg(F.sum("n").cast("long").alias(name))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Out-edge rows per node, 0 for sinks: (node, out_degree)."""
    return _degree(edges, "src", "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """In-edge rows per node, 0 for nodes nobody links to: (node, in_degree)."""
    return _degree(edges, "dst", "in_degree")


def adjacency(edges: DataFrame) -> DataFrame:
    """Each source's targets, repeats kept, ascending: (node, neighbors)."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbors")
    )


def _ends(edges: DataFrame) -> DataFrame:
    """Per node: whether it has an out-edge (o) and whether it has an in-edge (i)."""
    return (
        _both_ends(edges, "'o', true, 'i', false", "'o', false, 'i', true")
        .groupBy("node")
        .agg(F.max("o").alias("o"), F.max("i").alias("i"))
    )


def sink_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that are a target but never a source: (node)."""
    return _ends(edges).where(~F.col("o")).select("node")


def source_only_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that are a source but never a target (a self-link is an in-link): (node)."""
    return _ends(edges).where(~F.col("i")).select("node")


def self_loops(edges: DataFrame) -> DataFrame:
    """Nodes with edges to themselves: (node, loop_count)."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("loop_count"))
    )


def edge_multiplicity(edges: DataFrame, at_least: int = 2) -> DataFrame:
    """Directed pairs carried by several edge rows: (src, dst, edge_count)."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("edge_count"))
        .where(F.col("edge_count") >= at_least)
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Nodes per out-degree, including degree 0: (out_degree, node_count)."""
    return (
        out_degrees(edges)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).alias("node_count"))
    )


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k most linked-to nodes, ties to the smaller id: (position, node, in_degree).

    The limit runs as a distributed top-k (each task keeps k rows); the
    position is numbered over those k rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = in_degrees(edges).orderBy(F.desc("in_degree"), F.asc("node")).limit(k)
    order = Window.orderBy(F.desc("in_degree"), F.asc("node"))
    return ranked.select(F.row_number().over(order).cast("long").alias("position"), "node", "in_degree")


def approx_node_count(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct endpoints: (node_count)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).agg(
        F.approx_count_distinct("node", rsd).cast("long").alias("node_count")
    )


def heavy_in_degree(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """Nodes receiving at least ``share`` of all edge rows: (node, in_degree_estimate).

    The counts are exact: a partially aggregated count per target costs one
    shuffle of at most one row per target and map task, and the edge total is
    their sum.
    """
    counts = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree_estimate"))
    # The edge total is one number, the sum of the counts, applied as a literal.
    total = counts.agg(F.sum("in_degree_estimate")).first()[0] or 0
    return counts.where(F.col("in_degree_estimate") >= F.lit(share * total))


def merge_nodes(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """Replace nodes by what stands for them: (src, dst, edge_count).

    classes: node and page, at most one row a node; other nodes stand for
    themselves. All edge rows count, also those that become self-loops.
    Repeated edges are counted first, so each pair is looked up once.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("edge_count"))
    for end in ("src", "dst"):
        pages = classes.select(F.col("node").alias(end), F.col("page").alias(f"_{end}"))
        pairs = pairs.join(pages, end, "left").withColumn(end, F.coalesce(f"_{end}", end))
    return pairs.groupBy("src", "dst").agg(F.sum("edge_count").alias("edge_count"))
