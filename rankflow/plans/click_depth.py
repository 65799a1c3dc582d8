"""Breadth-first search: how many links lead from given pages to every other one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.plans.pagerank import Graph, along_edges, prepare_graph
from rankflow.plans.steps import Steps


def click_depth(edges: DataFrame | Graph, starts: DataFrame) -> DataFrame:
    """The smallest number of edges from any start to each node: (node, depth).

    edges: src and dst, followed in this direction; starts: node. A start has
    depth 0, and a node that no path reaches has depth null. Starts outside the
    graph are left aside. There is no limit on the depth.

    Only nodes reached for the first time move on, so each edge is followed
    once. Every depth is one job, which writes the nodes it reaches.
    """
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges)
    steps = Steps(graph.spark, "click-depth")
    try:
        nodes = graph.vertices().select("node", "chunks", F.col("deg").isNotNull().alias("sends"))
        nodes, _ = steps.write(nodes, -1)
        found = nodes.join(starts.select("node").distinct(), "node", "left_semi").select("node")
        depth, reached = 0, []
        while True:
            _, seen = steps.write(found, depth, F.count(F.lit(1)).alias("n"))
            if not seen["n"]:
                break
            reached.append(steps.path(depth))
            known = graph.spark.read.schema("node " + nodes.schema["node"].dataType.simpleString() + ", step int")
            known = known.option("basePath", steps.root).parquet(*reached)
            last = known.where(F.col("step") == depth).select("node")
            senders = nodes.where("sends").join(last, "node").selectExpr("node", "chunks", "true AS value")
            linked = along_edges(graph, senders, int(seen["n"])).select("node").distinct()
            found = linked.join(known.select("node"), "node", "left_anti")
            depth += 1
    finally:
        if not isinstance(edges, Graph):
            graph.release()
    if not reached:
        return nodes.select("node", F.lit(None).cast("long").alias("depth"))
    return nodes.join(known, "node", "left").select("node", F.col("step").cast("long").alias("depth"))
