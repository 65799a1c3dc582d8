"""Ranking from the viewpoint of given pages.

The surfer restarts at a seed instead of at any page, and also goes back to the
seeds from a page without out-links. Both only decide how much starts at the
seeds. So the scores are those of a surfer whose trips begin at the seeds and
end at pages without out-links, scaled to sum to the node count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import DAMPING
from rankflow.plans.leaps import Leaps, steps_ahead
from rankflow.plans.pagerank import Graph, prepare_graph
from rankflow.plans.pushing import START, push
from rankflow.plans.steps import Steps


def personalized_rank(
    edges: DataFrame | Graph, seeds: DataFrame, damping: float = DAMPING, error: float = 5e-5
) -> DataFrame:
    """Score every node by how often a surfer from the seeds is there: (node, score).

    edges: src and dst, repeated edges and self-loops counted; seeds: node, each
    with the same weight. Scores sum to the node count. Nodes that no path from
    a seed reaches score 0, as do all if no seed is in the graph.

    Each step moves on only what arrived in the last one (``moving``), and adds
    it to the score. Every score is then within the relative ``error`` of the
    exact one: if after k steps no node got more than a share e of its score in
    the last step, the steps still to come add at most a share of e * (k + 1).
    Where the changes shrink steadily, a step leaps ahead (see :class:`Leaps`), and
    counts in k as the steps it stands for.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must satisfy 0 <= damping < 1")
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges)
    steps = Steps(graph.spark, "personalized-rank")
    gained = F.max(F.abs(F.try_divide("moving", "score"))).alias("gained")
    counts = [F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"), gained]
    senders = F.count_if(F.expr("moving <> 0 AND deg IS NOT NULL")).alias("senders")
    try:
        seeds = seeds.select("node", F.lit(1.0).alias("seed")).distinct()
        first = F.coalesce("seed", F.lit(0.0))
        start = graph.vertices().join(seeds, "node", "left").withColumns({"score": first, "moving": first}).select(*START)
        state, seen = steps.write(start, 0, *counts, senders)
        k, passed, leaps = 0, 0.0, Leaps(damping)
        while seen["senders"] and seen["gained"] * (passed + 1) >= error:
            k += 1
            leap = leaps.factor_after(seen["gained"])
            passed += 1 + max(0.0, steps_ahead(leap))
            moved = push(graph, state, damping, int(seen["senders"]), leap=leap)
            state, seen = steps.write(moved, k, *counts, senders)
            steps.drop(k - 1)
    finally:
        if not isinstance(edges, Graph):
            graph.release()
    scale = seen["nodes"] / seen["total"] if seen["total"] else 0.0
    return state.select("node", (F.col("score") * F.lit(scale)).alias("score"))
