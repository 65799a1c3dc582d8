"""Connected components of a graph of links, in a few joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.scratch import staged


def _star(links: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    both: of larger neighbours; else of smaller ones, and the node.
    """
    own = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if both:
        own = own.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = own.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = own.where("v > u") if both else own.unionByName(least.select("u", F.col("u").alias("v")))
    found = near.join(least, "u").where("v <> m")
    return found.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked node.

    links: a and b, not null. Each turn lets nodes point to smaller ones until
    all point to the smallest of their component; the number of turns grows
    with the logarithm of the longest chain. Every turn is written to the
    scratch folder.

    Returns node and component; the smallest node of each component is left
    out. Without links there are no rows.
    """
    now = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        now = staged(_star(_star(now, True), False), "links")
