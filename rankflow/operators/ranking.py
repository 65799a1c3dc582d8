"""Operators over ranking state tables.

A state table holds one row per node: ``node``, raw ``score`` and
``prev_score`` (``-1000000.0`` when the node had no value before), and for
saved runs the ``iteration`` it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.ranking import DAMPING, HUB_EDGES, NO_PREVIOUS, base_score, change_rate, leak


def latest_iteration(saved: DataFrame) -> int | None:
    """Highest iteration number present (one scalar to the driver)."""
    value = saved.agg(F.max("iteration")).first()[0]
    return None if value is None else int(value)


def latest_state(saved: DataFrame) -> DataFrame:
    """Rows of the highest iteration. The filter is a literal, so it reaches
    the Parquet scan (and prunes partitions of a snapshot folder)."""
    last = latest_iteration(saved)
    if last is None:
        return saved.limit(0)
    return saved.where(F.col("iteration") == F.lit(last))


def init_ranks(edges: DataFrame, initial: float = 1.0) -> DataFrame:
    """Starting state: each distinct source with ``initial`` and no previous score."""
    return (
        edges.select(F.col("src").alias("node"))
        .distinct()
        .select("node", F.lit(initial).alias("score"), F.lit(NO_PREVIOUS).alias("prev_score"))
    )


def init_state(edges: DataFrame, initial: float = 1.0) -> DataFrame:
    """Starting state with each source's sorted out-neighbours:
    (node, score, prev_score, neighbors)."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.lit(initial).alias("score"),
        F.lit(NO_PREVIOUS).alias("prev_score"),
        F.array_sort(F.collect_list("dst")).alias("neighbors"),
    )


def contributions(
    state: DataFrame, edges: DataFrame, damping: float = DAMPING, hub_edges: int = HUB_EDGES
) -> DataFrame:
    """Share carried by each edge row whose source has a value:
    (link_id, src, dst, share) with share = damping * score(src) / deg(src).
    Without a ``link_id`` column in ``edges`` the output has none either.

    Each source's share is worked out once and then joined to its edges. A
    source with more than ``hub_edges`` edges is spread over several chunks, so
    that no task holds all its edges. The list of such sources has at most
    edges / ``hub_edges`` rows and is broadcast.
    """
    # Counting dst (never null in an edge) makes all branches read the same
    # columns of the edge input, so an upstream de-duplication runs once.
    deg = edges.groupBy("src").agg(F.count("dst").alias("_deg"))
    scores = state.select(F.col("node").alias("src"), F.col("score").alias("_score"))
    shares = deg.join(scores, "src").select(
        "src",
        ((F.col("_score") * F.lit(damping)) / F.col("_deg")).alias("share"),
        F.ceil(F.col("_deg") / F.lit(hub_edges)).cast("int").alias("_chunks"),
    )
    ids = ["link_id"] if "link_id" in edges.columns else []
    hubs = deg.where(F.col("_deg") > hub_edges).select("src", F.ceil(F.col("_deg") / F.lit(hub_edges)).alias("_spread"))
    chunk = F.coalesce(F.pmod(F.xxhash64(*ids, "dst"), F.col("_spread")), F.lit(0)).cast("int")
    # One struct column, so that the edges are spread by source and chunk together.
    keyed = edges.join(F.broadcast(hubs), "src", "left").select(*ids, "dst", F.struct("src", chunk.alias("chunk")).alias("_key"))
    spread = shares.select("src", "share", F.explode(F.expr("sequence(0, _chunks - 1)")).alias("chunk"))
    return keyed.join(spread.select(F.struct("src", "chunk").alias("_key"), "share"), "_key").select(
        *ids, F.col("_key.src").alias("src"), "dst", "share"
    )


def inflow(contribs: DataFrame) -> DataFrame:
    """Sum of the shares arriving at each target: (node, inflow)."""
    return contribs.groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("inflow"))


def update_ranks(
    state: DataFrame, inflows: DataFrame, leak_value: float = 0.0, damping: float = DAMPING, edges: DataFrame | None = None
) -> DataFrame:
    """New state from the old state and the inflow: (node, score, prev_score).

    A full outer join on node: every node of the state keeps a row (a node
    without in-links gets ``(1 - damping) + leak``), every node receiving
    inflow enters with the no-previous marker, and with ``edges`` every other
    endpoint enters as well. The iterative loop fuses this step with the
    inflow aggregation; this operator states it on its own.
    """
    old = state.select("node", F.col("score").alias("_old"))
    joined = old.join(inflows.select("node", "inflow"), "node", "full")
    if edges is not None:
        ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        joined = joined.join(ends, "node", "full")
    return joined.select(
        "node",
        (F.lit(base_score(damping) + leak_value) + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
        F.coalesce(F.col("_old"), F.lit(NO_PREVIOUS)).alias("prev_score"),
    )


def change_rates(state: DataFrame) -> DataFrame:
    """Absolute relative change per node: (node, change_rate)."""
    return state.select("node", change_rate(F.col("score"), F.col("prev_score")).alias("change_rate"))


def rank_stats(saved: DataFrame) -> DataFrame:
    """Per iteration: max change rate, node count and raw score total."""
    return saved.groupBy("iteration").agg(
        F.max(change_rate(F.col("score"), F.col("prev_score"))).alias("max_change_rate"),
        F.count(F.lit(1)).alias("node_count"),
        F.sum("score").alias("total_score"),
    )


def leak_per_node(saved: DataFrame) -> DataFrame:
    """Per iteration: the missing score mass per node, (N - T) / N."""
    return (
        saved.groupBy("iteration")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("t"))
        .select("iteration", leak(F.col("n"), F.col("t")).alias("leak"))
    )


def check_state(state: DataFrame, iteration: int, tol: float = 0.01, max_iter: int = 200) -> DataFrame:
    """Stop test of one iteration's state: (iteration, max_change_rate,
    node_count, total_score, leak, stop)."""
    stats = state.agg(
        F.coalesce(F.max(change_rate(F.col("score"), F.col("prev_score"))), F.lit(0.0)).alias("max_change_rate"),
        F.count(F.lit(1)).alias("node_count"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("total_score"),
    )
    return stats.select(
        F.lit(iteration).cast("int").alias("iteration"),
        "max_change_rate",
        "node_count",
        "total_score",
        leak(F.col("node_count"), F.col("total_score")).alias("leak"),
        ((F.col("max_change_rate") < F.lit(tol)) | F.lit(iteration >= max_iter)).alias("stop"),
    )


def final_ranks(state: DataFrame, leak_value: float | None = None) -> DataFrame:
    """Published scores: raw score plus the leak: (node, score).

    Without ``leak_value`` the state's own leak is used: one global aggregate
    whose single number is added as a literal.
    """
    if leak_value is None:
        stats = state.agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("t")).first()
        n, t = int(stats["n"]), float(stats["t"] or 0.0)
        leak_value = (n - t) / n if n > 0 else 0.0
    return state.select("node", (F.col("score") + F.lit(leak_value)).alias("score"))


def score_delta(saved: DataFrame) -> DataFrame:
    """Each node's score in the last saved iteration against the one saved before it.

    Returns node, old_score, new_score and score_delta for every node of
    either; what is missing in one is null. With fewer than two saved
    iterations there are no rows.
    """
    last = [r.iteration for r in saved.select("iteration").distinct().orderBy(F.desc("iteration")).limit(2).collect()]
    new, old = last if len(last) == 2 else (None, None)
    score = [F.max(F.when(F.col("iteration") == F.lit(i), F.col("score"))) for i in (old, new)]
    both = saved.where(F.col("iteration").isin(last) & F.lit(len(last) == 2)).groupBy("node")
    found = both.agg(score[0].alias("old_score"), score[1].alias("new_score"))
    return found.withColumn("score_delta", F.col("new_score") - F.col("old_score"))
