"""Which pages can all reach each other, and where the others lie around the largest such group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.graph import vertices
from rankflow.plans.click_depth import click_depth
from rankflow.plans.pagerank import along_edges, prepare_graph
from rankflow.plans.steps import Steps


def _reversed(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _reached(pairs: DataFrame, starts: DataFrame) -> DataFrame:
    """The starts and all nodes that a path leads to from one of them."""
    return click_depth(pairs, starts).where("depth IS NOT NULL").select("node").union(starts.select("node")).distinct()


def _inside(pairs: DataFrame, gone: DataFrame) -> DataFrame:
    """The pairs that touch none of some nodes."""
    for end in ("src", "dst"):
        pairs = pairs.join(gone.select(F.col("node").alias(end)), end, "left_anti")
    return pairs.select("src", "dst")


def _first_ancestors(pairs: DataFrame) -> DataFrame:
    """For each node, the first one in a random order among itself and all that lead to it: (node, root)."""
    graph, steps = prepare_graph(pairs), Steps(pairs.sparkSession, "ancestors")
    senders = F.count_if("fresh").alias("senders")
    try:
        own = F.struct(F.xxhash64("node").alias("place"), F.col("node").alias("of"))
        start = graph.vertices().select("node", "chunks", own.alias("root"), F.lit(True).alias("fresh"))
        state, seen = steps.write(start, 0, senders)
        step = 0
        while seen["senders"]:
            step += 1
            sent = along_edges(graph, state.where("fresh").selectExpr("node", "chunks", "root AS value"), int(seen["senders"]))
            best = sent.groupBy("node").agg(F.min("value").alias("new"))
            fresh = F.coalesce(F.col("new") < F.col("root"), F.lit(False))
            moved = state.drop("fresh").join(best, "node", "left").select(
                "node", "chunks", F.when(fresh, F.col("new")).otherwise(F.col("root")).alias("root"), fresh.alias("fresh")
            )
            state, seen = steps.write(moved, step, senders)
            steps.drop(step - 1)
    finally:
        graph.release()
    return state.select("node", F.col("root.of").alias("root"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of nodes that can all reach each other: (node, component), the smallest node of the group.

    edges: src and dst. A node that shares this with no other is a group of its own.

    The node with the most ways through it most likely lies in the largest group,
    which is what it reaches and is reached from. The rest falls into the areas of
    nodes with the same first ancestor, in random order. In each area, the nodes
    that lead back to this ancestor are its group. The areas break up quickly, so
    about log(nodes) turns are enough.
    """
    steps = Steps(edges.sparkSession, "strong-components")
    nodes, _ = steps.write(vertices(edges), 0)
    count = F.count(F.lit(1)).alias("n")
    pairs, left = steps.write(edges.where("src <> dst").select("src", "dst").distinct(), 1, count)
    ends = pairs.select(F.explode(F.expr("array(named_struct('node', src, 'o', 1, 'i', 0), named_struct('node', dst, 'o', 0, 'i', 1))")).alias("e"))
    ways = ends.select("e.*").groupBy("node").agg((F.sum("o") * F.sum("i")).alias("ways"))
    first = ways.orderBy(F.desc("ways"), "node").select("node").first()
    groups, step = [], 2
    while left["n"]:
        if step == 2:
            start = nodes.where(F.col("node") == F.lit(first.node))
            group = _reached(pairs, start).join(_reached(_reversed(pairs), start), "node").withColumn("root", F.lit(first.node))
        else:
            roots, _ = steps.write(_first_ancestors(pairs), step)
            area = pairs.join(roots.selectExpr("node AS src", "root"), "src").join(roots.selectExpr("node AS dst", "root"), ["dst", "root"])
            back = _reached(_reversed(area), roots.where("node = root"))
            group = roots.join(back, "node")
        group, _ = steps.write(group.select("node", "root"), step + 1)
        groups.append(group)
        pairs, left = steps.write(_inside(pairs, group), step + 2, count)
        step += 3
    found = nodes.withColumn("root", F.col("node"))
    if groups:
        known = groups[0]
        for group in groups[1:]:
            known = known.union(group)
        found = nodes.join(known, "node", "left").withColumn("root", F.coalesce("root", "node"))
    found, _ = steps.write(found, step)
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")


def web_regions(edges: DataFrame) -> DataFrame:
    """Where each node lies around the core: (node, component, component_size, region).

    The core is the largest group of :func:`strong_components`, ties to the one
    with the smallest node. A region is core, in (leads to the core), out (reached
    from it), side (joined to it only if directions are ignored) or island.
    """
    steps = Steps(edges.sparkSession, "regions")
    found, _ = steps.write(strong_components(edges), 0)
    sizes, _ = steps.write(found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), 1)
    largest = sizes.orderBy(F.desc("component_size"), "component").limit(1)
    core, _ = steps.write(found.join(largest, "component").select("node"), 2)
    both = edges.select("src", "dst").union(_reversed(edges))
    regions = found.join(sizes, "component")
    for name, links in (("core", None), ("in", _reversed(edges)), ("out", edges), ("side", both)):
        nodes = core if links is None else _reached(links, core)
        regions = regions.join(nodes.withColumn(name, F.lit(name)), "node", "left")
    return regions.select("node", "component", "component_size", F.coalesce("core", "in", "out", "side", F.lit("island")).alias("region"))
