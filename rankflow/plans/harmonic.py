"""Harmonic centrality: how near a page is to all pages that lead to it.

In a web graph, nearly all pages have the pages behind one busy page in common:
whatever leads to the busy page leads to all that it reaches. That crowd is
counted exactly, and its distances are taken from a sample, with one bit for each
sampled page. Only what leads to a page from outside the crowd needs sketches.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.plans.click_depth import click_depth
from rankflow.plans.pagerank import STATE_ROW_BYTES, Graph, along_edges, prepare_graph
from rankflow.plans.steps import Steps

#: Sampled pages, in words of 64 bits.
WORDS = 16


def harmonic_centrality(edges: DataFrame | Graph, precision: int = 12) -> DataFrame:
    """The sum of 1 / distance over all other nodes that lead to a node: (node, centrality).

    edges: src and dst, followed in this direction. There is no limit on the
    distance. Repeated edges and self-loops change nothing, and a node without
    in-links from others has exactly 0.

    The standard error is about 1.04 / sqrt(2 ** precision) at the most, and small
    counts are nearly exact. If the sample is less exact than that for any node,
    as in graphs with very long paths, sketches count the crowd as well.
    """
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges)
    steps = Steps(graph.spark, "nearness")
    try:
        linked = graph.edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n"))
        busy = linked.join(graph.degree, "node").orderBy(F.least("n", "deg").desc(), "node").select("node").limit(1)
        busy, _ = steps.write(busy, 0)
        back = graph.edges.selectExpr("dst AS src", "key.src AS dst")
        ahead = click_depth(graph, busy).selectExpr("node", "depth IS NOT NULL AS ahead")
        behind = click_depth(back, busy).selectExpr("node", "depth IS NOT NULL AS behind")
        nodes = graph.vertices().join(ahead, "node").join(behind, "node")
        nodes, seen = steps.write(nodes, 1, F.count_if("behind").alias("crowd"), F.count(F.lit(1)).alias("all"))
        near, error = _from_crowd(graph, nodes, int(seen["crowd"]), int(seen["all"]))
        if error > 1.04 / sqrt(1 << precision):
            return _sketched(graph, precision)
        # What the crowd does not lead to is only led to by its like, and what is not in the crowd only leads to its like.
        apart = _links_from(graph, nodes.where("NOT ahead"), int(seen["all"])).join(
            nodes.where("NOT ahead").select(F.col("node").alias("dst")), "dst", "left_semi"
        )
        beside = _links_from(graph, nodes.where("NOT behind"), int(seen["all"]))
        for name, links in (("apart", apart), ("beside", beside)):
            rest = prepare_graph(links)
            try:
                nodes = nodes.join(_sketched(rest, precision).withColumnRenamed("centrality", name), "node", "left")
            finally:
                rest.release()
        total = F.when(F.col("ahead"), F.col("near") + F.coalesce("beside", F.lit(0.0))).otherwise(F.coalesce("apart", F.lit(0.0)))
        return nodes.join(near, "node", "left").select("node", total.alias("centrality"))
    finally:
        if not isinstance(edges, Graph):
            graph.release()


def _links_from(graph: Graph, nodes: DataFrame, known_nodes: int) -> DataFrame:
    """The edges that start at some nodes: (src, dst)."""
    senders = nodes.where("deg IS NOT NULL").selectExpr("node", "chunks", "node AS value")
    return along_edges(graph, senders, known_nodes).selectExpr("value AS src", "node AS dst")


def _from_crowd(graph: Graph, nodes: DataFrame, crowd: int, known_nodes: int) -> tuple[DataFrame, float]:
    """The sum of 1 / distance over the crowd, (node, near), and the largest relative standard error.

    nodes: node, deg, chunks, ahead and behind, true for the ``crowd`` nodes
    that lead to all nodes ahead. Their direct links are counted; the rest is the
    mean over a sample. Each node keeps a bit for each sampled one that leads to
    it, and only sends on the bits that are new to it.
    """
    words = range(WORDS)
    steps = Steps(graph.spark, "crowd")
    chosen = nodes.where("behind").orderBy(F.xxhash64("node"), "node").limit(64 * WORDS).agg(F.collect_list("node").alias("all"))
    chosen = chosen.select(F.posexplode("all").alias("place", "node"))
    direct = _links_from(graph, nodes.where("behind"), known_nodes).where("src <> dst")
    direct = direct.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("direct"))
    own = [f"IF(place DIV 64 = {i}, shiftleft(1L, place % 64), 0L) AS w{i}" for i in words]
    start = nodes.join(F.broadcast(chosen), "node", "left").join(direct, "node", "left").selectExpr(
        "node", "deg", "chunks", "ahead", f"{crowd}L - int(behind) - coalesce(direct, 0L) AS far", "coalesce(direct, 0L) AS direct",
        "0L AS met", "0.0D AS total", "0.0D AS squares", "place IS NOT NULL AS moves",
        f"named_struct({', '.join(f"'w{i}', coalesce({x.split(' AS ')[0]}, 0L)" for i, x in enumerate(own))}) AS fresh",
    ).withColumn("known", F.col("fresh"))
    senders = F.count_if(F.expr("moves AND deg IS NOT NULL")).alias("senders")
    state, seen = steps.write(start, 0, senders)
    distance = 0
    while seen["senders"]:
        distance += 1
        moving = state.where("moves AND deg IS NOT NULL").selectExpr("node", "chunks", "fresh AS value")
        sent = along_edges(graph, moving, int(seen["senders"]) * (8 * WORDS // STATE_ROW_BYTES + 1))
        came = sent.groupBy("node").agg(*[F.bit_or(f"value.w{i}").alias(f"w{i}") for i in words])
        fresh = ", ".join(f"'w{i}', coalesce(w{i}, 0L) & ~known.w{i}" for i in words)
        known = ", ".join(f"'w{i}', known.w{i} | fresh.w{i}" for i in words)
        new = state.drop("fresh", "moves").join(came, "node", "left").withColumn("fresh", F.expr(f"named_struct({fresh})"))
        new = new.withColumn("new", F.expr(" + ".join(f"bit_count(fresh.w{i})" for i in words)))
        # Direct links are counted already.
        met = "new" if distance > 1 else "0"
        new = new.selectExpr(
            "node", "deg", "chunks", "ahead", "far", "direct", f"met + {met} AS met", f"total + {met} / {distance}D AS total",
            f"squares + {met} / {distance * distance}D AS squares", "new > 0 AS moves", "fresh", f"named_struct({known}) AS known",
        )
        state, seen = steps.write(new, distance, senders)
        steps.drop(distance - 1)
    mean = "coalesce(total / nullif(met, 0L), 0.0D)"
    spread = f"sqrt(greatest(0.0D, squares / met - {mean} * {mean}) / met * (1 - met / far))"
    error = F.expr(f"CASE WHEN far = 0 THEN 0.0D WHEN met = 0 THEN 1.0D ELSE far * {spread} / (direct + far * {mean}) END")
    found = state.where("ahead").select("node", F.expr(f"direct + far * {mean}").alias("near"), error.alias("error"))
    found, seen = steps.write(found, distance + 1, F.max("error").alias("error"))
    steps.drop(distance)
    return found.select("node", "near"), float(seen["error"] or 0.0)


def _sketched(graph: Graph, precision: int) -> DataFrame:
    """The same sums from sketches alone: (node, centrality).

    Each node keeps a sketch of the nodes that lead to it, 2 ** precision
    registers at the most. In step t it takes in the sketches of those that link
    to it, and what its count gains lies t links away. Only sketches that grew
    are sent on, and the last step finds none.
    """
    steps = Steps(graph.spark, "harmonic-centrality")
    # A sketch is larger than the state row that the broadcast limit is counted in.
    rows_a_sketch = (1 << precision) // STATE_ROW_BYTES + 1
    senders = F.count_if(F.expr("grew AND deg IS NOT NULL")).alias("senders")
    start = graph.vertices().groupBy("node").agg(
        F.max("deg").alias("deg"),
        F.max("chunks").alias("chunks"),
        F.hll_sketch_agg("node", precision).alias("sketch"),
        F.lit(1).cast("long").alias("known"),
        F.lit(0.0).alias("centrality"),
        F.lit(True).alias("grew"),
    )
    state, seen = steps.write(start, 0, senders)
    distance = 0
    while seen["senders"]:
        distance += 1
        moving = state.where("grew AND deg IS NOT NULL").selectExpr("node", "chunks", "sketch AS value")
        sent = along_edges(graph, moving, int(seen["senders"]) * rows_a_sketch)
        none = ["CAST(NULL AS BIGINT) AS deg", "CAST(NULL AS INT) AS chunks", "value AS sketch", "0L AS known", "0.0D AS centrality"]
        both = state.drop("grew").select("node", "deg", "chunks", "sketch", "known", "centrality").union(sent.selectExpr("node", *none))
        joined = both.groupBy("node").agg(
            *[F.max(c).alias(c) for c in ("deg", "chunks", "known", "centrality")], F.hll_union_agg("sketch").alias("sketch")
        )
        count = joined.withColumn("count", F.greatest(F.hll_sketch_estimate("sketch"), "known"))
        grown = count.select(
            "node",
            "deg",
            "chunks",
            "sketch",
            F.col("count").alias("known"),
            (F.col("centrality") + (F.col("count") - F.col("known")) / F.lit(distance)).alias("centrality"),
            (F.col("count") > F.col("known")).alias("grew"),
        )
        state, seen = steps.write(grown, distance, senders)
        steps.drop(distance - 1)
    return state.select("node", "centrality")
