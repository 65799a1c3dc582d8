"""Ranking by moving on only what is new.

A state has node, deg and chunks (as in ``graph.degree``), score, and moving:
the part of the score that has not been passed on to the linked nodes yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.plans.leaps import steps_ahead
from rankflow.plans.pagerank import Graph, along_edges

START = ("node", "deg", "chunks", "score", "moving")


def waiting(hold: float = 0.0) -> str:
    """The nodes that still have to pass something on: more than a share ``hold`` of their score."""
    return f"deg IS NOT NULL AND abs(moving) > {hold!r}D * abs(score)"


def push(graph: Graph, state: DataFrame, damping: float, senders: int, hold: float = 0.0, leap: float = 0.0) -> DataFrame:
    """Pass on what is waiting, times the damping, and add it to the scores it reaches.

    ``senders`` is the number of nodes with something waiting. Smaller amounts
    are held until more arrives. ``leap`` is a factor of :class:`Leaps`: what
    arrives then also counts for later steps, and what still moves makes up for it.
    """
    ahead = steps_ahead(leap)
    sent = along_edges(
        graph, state.where(waiting(hold)).selectExpr("node", "chunks", f"{damping!r}D * moving / deg AS value"), senders
    )
    held = f"CASE WHEN deg IS NULL THEN 0.0D WHEN {waiting(hold)} THEN {-ahead!r}D * moving ELSE moving END AS moving"
    old = state.selectExpr("node", "deg", "chunks", "score", held, "0.0D AS arrived")
    none = ["CAST(NULL AS BIGINT) AS deg", "CAST(NULL AS INT) AS chunks", "CAST(NULL AS DOUBLE) AS score", "0.0D AS moving"]
    new = sent.selectExpr("node", *none, f"{1 + ahead!r}D * value * m AS arrived")
    return old.union(new).groupBy("node").agg(
        F.max("deg").alias("deg"),
        F.max("chunks").alias("chunks"),
        F.expr("max(score) + sum(arrived)").alias("score"),
        F.expr("sum(moving) + sum(arrived)").alias("moving"),
    )
