"""How tightly the neighbours of a page are linked with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.graph import vertices
from rankflow.plans.steps import Steps


def page_clustering(edges: DataFrame) -> DataFrame:
    """Triangles around each node: (node, neighbours, triangles, clustering).

    edges: src and dst. Two nodes are neighbours if an edge joins them in either
    direction; repeated edges and self-loops add nothing. ``clustering`` is the
    share of a node's pairs of neighbours that are neighbours too, null with
    fewer than two neighbours.

    Each pair is directed from the node with fewer neighbours to the other one.
    No node then has more than sqrt(2 * pairs) ways out, so a page that most
    others link to does not make all pairs of them.
    """
    steps = Steps(edges.sparkSession, "clustering")
    ends = F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    pairs, _ = steps.write(edges.where("src <> dst").select(*ends).distinct(), 0)
    degree = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours"))
    degree, _ = steps.write(degree, 1)
    for end in ("a", "b"):
        pairs = pairs.join(degree.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"_{end}")), end)
    ways, _ = steps.write(pairs.select("a", "b", F.least("_a", "_b")["node"].alias("low"), F.greatest("_a", "_b")["node"].alias("high")), 2)
    first, second = (ways.select("low", F.col("high").alias(name)) for name in ("x", "y"))
    wedges = first.join(second, "low").where("x < y")
    closed = wedges.join(ways.select(F.col("a").alias("x"), F.col("b").alias("y")), ["x", "y"])
    triangles = closed.select(F.explode(F.array("low", "x", "y")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    found = vertices(edges).join(degree, "node", "left").join(triangles, "node", "left").fillna(0, ["neighbours", "triangles"])
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))
