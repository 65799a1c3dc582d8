"""Two scores that support each other: good hubs link to good authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.plans.pagerank import Graph, along_edges, prepare_graph
from rankflow.plans.steps import Steps


def _gather(graph: Graph, scores: DataFrame, known: int) -> DataFrame:
    """For each node, the sum of the scores of all nodes that link to it in this graph."""
    senders = graph.degree.join(scores, "node").selectExpr("node", "chunks", "score AS value")
    return along_edges(graph, senders, known).groupBy("node").agg(F.expr("sum(value * m)").alias("score"))


def hubs_and_authorities(edges: DataFrame, rounds: int = 20) -> DataFrame:
    """Score every node as an authority and as a hub: (node, authority, hub).

    edges: src and dst; repeated edges and self-loops count. All hub scores start
    at 1. In each round a node's authority becomes the sum of the hub scores that
    link to it, and its hub score the sum of the authorities it links to. After
    each half, the squares of the scores sum to 1.

    The pairs are kept twice, by source and by target, so neither half moves
    them. A score is divided by its norm when the next half reads it.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    ahead, back = prepare_graph(edges), prepare_graph(edges, src="dst", dst="src")
    steps = Steps(edges.sparkSession, "hubs")
    squares = [F.sum(F.col("score") * F.col("score")).alias("squares"), F.count(F.lit(1)).alias("n")]

    def half(graph: Graph, scores: DataFrame, known: int, step: int) -> tuple[DataFrame, int]:
        table, seen = steps.write(_gather(graph, scores, known), step, *squares)
        norm = (seen["squares"] or 1.0) ** 0.5
        return table.select("node", (F.col("score") / F.lit(norm)).alias("score")), int(seen["n"])

    try:
        nodes, _ = steps.write(ahead.vertices().select("node"), -1)
        hubs, known = ahead.degree.select("node", F.lit(1.0).alias("score")), ahead.source_count
        for step in range(0, 2 * rounds, 2):
            authorities, known = half(ahead, hubs, known, step)
            hubs, known = half(back, authorities, known, step + 1)
            if step:
                steps.drop(step - 1)
                steps.drop(step - 2)
    finally:
        ahead.release()
        back.release()
    scored = nodes.join(authorities.withColumnRenamed("score", "authority"), "node", "left")
    return scored.join(hubs.withColumnRenamed("score", "hub"), "node", "left").fillna(0.0, ["authority", "hub"])
