"""Bringing published scores up to date with a changed graph, without ranking it anew.

The scores are those of :func:`textbook_pagerank`. Their uneasy part is the
score of nodes without out-links, which goes to all nodes alike: one change
there moves every score. Without that part the scores only differ by a common
factor, and a change stays near the changed links. So the published scores are
freed of it, what no longer fits is passed on from node to node, and the result
is scaled to sum to the node count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import DAMPING, base_score
from rankflow.plans.leaps import Leaps
from rankflow.plans.pagerank import Graph, along_edges, prepare_graph
from rankflow.plans.pushing import START, push, waiting
from rankflow.plans.steps import Steps


def _without_sinks(ranks: DataFrame, earlier: DataFrame, damping: float) -> float:
    """The factor that frees published scores of what nodes without out-links gave to all."""
    sinks = ranks.join(earlier.select(F.col("src").alias("node")).distinct(), "node", "left_anti")
    nodes, lost = ranks.count(), sinks.agg(F.sum("score")).first()[0] or 0.0
    own = base_score(damping) * nodes
    return own / (own + damping * lost) if nodes else 1.0


def refresh_ranks(
    ranks: DataFrame, earlier: DataFrame, edges: DataFrame | Graph, damping: float = DAMPING, hold: float = 1e-8
) -> DataFrame:
    """Scores of the graph ``edges`` from those of the ``earlier`` one: (node, score).

    ranks: node and score, as :func:`textbook_pagerank` gives them for the edges
    ``earlier``. Nodes may be new or gone, and edges added or removed.

    One pass over the edges finds how much each node's score no longer fits its
    in-links. Only nodes where this is more than a share ``hold`` of the score
    pass it on, so each step costs as much as there is still to correct. Where the
    corrections shrink steadily, a step leaps ahead (see :class:`Leaps`).
    """
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges)
    steps = Steps(graph.spark, "refresh-ranks")
    base, factor = base_score(damping), _without_sinks(ranks, earlier, damping)
    counts = [
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"),
        F.count_if(F.expr(waiting(hold))).alias("senders"),
        F.coalesce(F.max(F.abs(F.try_divide("moving", "score"))), F.lit(0.0)).alias("gained"),
    ]
    try:
        old = ranks.select("node", (F.col("score") * F.lit(factor)).alias("old"))
        nodes = graph.vertices().join(old, "node", "left").withColumn("old", F.coalesce("old", F.lit(0.0)))
        nodes, seen = steps.write(nodes, -1, F.count("deg").alias("senders"))
        senders = nodes.where("deg IS NOT NULL").selectExpr("node", "chunks", f"{damping!r}D * old / deg AS value")
        arrived = along_edges(graph, senders, int(seen["senders"])).groupBy("node").agg(F.expr("sum(value * m)").alias("arrived"))
        score = F.lit(base) + F.coalesce("arrived", F.lit(0.0))
        start = nodes.join(arrived, "node", "left").withColumns({"score": score, "moving": score - F.col("old")})
        state, seen = steps.write(start.select(*START), 0, *counts)
        k, leaps = 0, Leaps(damping)
        while seen["senders"]:
            k += 1
            moved = push(graph, state, damping, int(seen["senders"]), hold, leaps.factor_after(seen["gained"]))
            state, seen = steps.write(moved, k, *counts)
            steps.drop(k - 1)
    finally:
        if not isinstance(edges, Graph):
            graph.release()
    scale = seen["nodes"] / seen["total"] if seen["total"] else 0.0
    return state.select("node", (F.col("score") * F.lit(scale)).alias("score"))
