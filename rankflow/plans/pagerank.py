"""Iterative damped random-walk ranking over a directed multigraph.

The rule, for edge rows ``u -> v`` (repeats and self-loops count):

* start: ``r0(u) = 1.0`` for every node with an out-edge, leak ``L0 = 0``;
* iteration k: ``r_k(v) = (1 - d) + L_(k-1) + sum over u -> v of d * r_(k-1)(u) / deg(u)``
  for every node v, where a node without a value yet sends nothing and has
  previous score ``-1000000.0``;
* ``c_k`` is the largest ``|(r_k - prev) / prev|``, ``L_k = (N - sum r_k) / N``;
* stop at the first k with ``c_k < tol`` or at ``max_iter``; publish ``r_K + L_K``.

Score lost at sinks is handed back one iteration late through the leak, so on
graphs with sinks the result is not textbook PageRank; :func:`textbook_pagerank`
computes that one.

Physical plan:

1. The graph is prepared once: repeated edges are collapsed into pairs with a
   multiplicity, hash-partitioned by ``struct(src, chunk)`` and persisted.
   ``chunk`` is 0 except for sources with more than ``hub_edges`` out-edges,
   whose pairs are spread over several chunks so that no task holds a whole
   hub. Out-degrees and chunk counts come from the cached pairs and travel
   with the state rows, not with every edge.
2. Each iteration joins the nodes that have out-edges to the cached pairs,
   which never move: the senders are broadcast while their observed size
   allows, otherwise shuffled into the cached partitioning and hashed. Hub
   rows are replicated once per chunk.
3. Contributions and the old state are unioned and aggregated by node: one
   shuffle whose map side pre-sums the shares, so a node receiving a third of
   all links sends one partial sum per map task.
4. The new state is written as a Parquet snapshot per iteration under a run
   folder; the write's ``observe`` yields the change rate, node count and score
   total without a second scan, and reading the snapshot back cuts the lineage.
   A stopped run continues from its last snapshot (:func:`resume_pagerank`).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.functions.ranking import (
    DAMPING,
    HUB_EDGES,
    MAX_ITERATIONS,
    NO_PREVIOUS,
    TOLERANCE,
    base_score,
    change_rate,
)
from rankflow.plans.leaps import Leaps
from rankflow.session import fresh_dir, path_exists, remove_own_dir

# Approximate bytes of one state row on the join side (id, chunk, score, overhead).
STATE_ROW_BYTES = 48

TRACE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.LongType(), False),
        T.StructField("max_change_rate", T.DoubleType(), False),
        T.StructField("node_count", T.LongType(), False),
        T.StructField("total_score", T.DoubleType(), False),
        T.StructField("leak", T.DoubleType(), False),
    ]
)


@dataclass
class Graph:
    """A prepared, persisted edge table ready for repeated ranking passes."""

    edges: DataFrame  # key struct<src, chunk>, dst, m (multiplicity)
    degree: DataFrame  # node, deg (out-edge rows), chunks (null unless split)
    num_partitions: int
    hub_count: int
    source_count: int
    chunk_rows: int = 0  # extra sender rows from replicating hubs per chunk
    id_bytes: int = 0  # of the longest text id

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    def sources(self) -> DataFrame:
        """Nodes with an out-edge: (node, deg, chunks)."""
        return self.degree

    def vertices(self) -> DataFrame:
        """Every endpoint with its out-degree and chunk count (null for sinks)."""
        targets = self.edges.selectExpr("dst AS node", "CAST(NULL AS BIGINT) AS deg", "CAST(NULL AS INT) AS chunks")
        return (
            self.degree.select("node", "deg", "chunks")
            .union(targets)
            .groupBy("node")
            .agg(F.max("deg").alias("deg"), F.max("chunks").alias("chunks"))
        )

    def release(self) -> None:
        self.edges.unpersist()
        self.degree.unpersist()


def prepare_graph(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    count: str | None = None,
    num_partitions: int | None = None,
    hub_edges: int = HUB_EDGES,
    persist: bool = True,
) -> Graph:
    """Collapse, partition and persist an edge table.

    ``count`` names an optional column of edge multiplicities (for example a
    link count of an aggregated graph); without it every row is one edge.
    A null endpoint fails the job. ``persist=False`` skips the caches, for a
    single pass over the graph.

    Plan: one shuffle collapses repeated pairs; the out-degrees are a partial
    aggregate of the pairs; the sources with more than ``hub_edges`` distinct
    targets (at most pairs / ``hub_edges`` of them, so the list is small by
    construction) are broadcast to assign chunks; one more shuffle partitions
    the pairs by ``struct(src, chunk)``. The out-degree travels with the
    state, not with every edge, so no edge-sized join is needed.
    """
    if hub_edges < 1:
        raise ValueError("hub_edges must be at least 1")
    spark = edges.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s, d = F.col(src), F.col(dst)
    checked = F.when(s.isNull() | d.isNull(), F.raise_error(F.lit("edge with a null endpoint")))
    mult = F.col(count).cast("long") if count else F.lit(1).cast("long")
    rows = edges.select(checked.otherwise(s).alias("src"), d.alias("dst"), mult.alias("m"))
    pairs = rows.groupBy("src", "dst").agg(F.sum("m").alias("m"))
    hubs = (
        pairs.groupBy("src")
        .agg(F.count(F.lit(1)).alias("_pairs"))
        .where(F.col("_pairs") > hub_edges)
        .select("src", F.ceil(F.col("_pairs") / F.lit(hub_edges)).cast("int").alias("_chunks"))
    )
    chunk = F.when(F.col("_chunks").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("_chunks")))
    # The join key is one struct column: a constant chunk on the state side
    # cannot be folded into a filter that would re-key the join on src alone
    # and re-shuffle the cached table.
    keyed = pairs.join(F.broadcast(hubs), "src", "left").select(
        F.struct("src", chunk.cast("int").alias("chunk")).alias("key"),
        "dst",
        "m",
    )
    # Sorted once, so that a sort-merge join of an iteration only sorts the state.
    cached = keyed.repartition(parts, "key").sortWithinPartitions("key")
    if persist:
        cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
    # Chunks actually used by a source: 0..max(chunk). Derived from the cached
    # table, so the input is read once.
    degree = cached.groupBy(F.col("key.src").alias("node")).agg(
        F.sum("m").alias("deg"),
        F.when(F.max("key.chunk") > 0, F.max("key.chunk") + 1).cast("int").alias("chunks"),
    )
    if persist:
        degree = degree.persist(StorageLevel.MEMORY_AND_DISK)
    text_ids = isinstance(degree.schema["node"].dataType, T.StringType)
    # Materialises both caches; the counts decide whether iterations split
    # hubs and how the first iteration joins.
    counts = degree.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("chunks").alias("hubs"),
        F.coalesce(F.sum(F.col("chunks") - 1), F.lit(0)).alias("extra"),
        F.coalesce(F.max(F.octet_length("node")) if text_ids else F.lit(0), F.lit(0)).alias("id_bytes"),
    ).first()
    return Graph(cached, degree, parts, int(counts["hubs"]), int(counts["n"]), int(counts["extra"]), int(counts["id_bytes"]))


@dataclass
class RankResult:
    """Outcome of one ranking run."""

    ranks: DataFrame  # node, score (published, leak added)
    trace: DataFrame  # iteration, max_change_rate, node_count, total_score, leak
    iterations: int
    converged: bool
    node_count: int
    leak: float
    state_dir: str
    trace_rows: list[dict] = field(default_factory=list)

    def state(self) -> DataFrame:
        """Raw state of the last iteration: node, score, prev_score."""
        path = snapshot_path(self.state_dir, self.iterations)
        return self.ranks.sparkSession.read.parquet(path).select("node", "score", "prev_score")


def trace_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """One row per iteration, as in ``RankResult.trace``."""
    return spark.createDataFrame([tuple(r[f.name] for f in TRACE_SCHEMA) for r in rows], TRACE_SCHEMA)


def snapshot_path(state_dir: str, iteration: int) -> str:
    return f"{state_dir.rstrip('/')}/iteration={iteration}"


def _broadcast_limit(spark: SparkSession) -> int:
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        return int(raw)
    except ValueError:
        return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(raw))


def _double(x: float) -> str:
    """A SQL literal of exactly this double."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def along_edges(graph: Graph, senders: DataFrame, known_nodes: int | None) -> DataFrame:
    """Carry a value from each sender to all it links to: (node, value, m).

    senders: node, chunks (as in ``graph.degree``) and value. ``known_nodes``
    bounds their number: senders are broadcast while that many fit the
    broadcast threshold, and otherwise shuffled to the pairs' partitioning.
    The pairs never move. ``m`` is the number of edges between the two nodes.
    """
    if graph.hub_count:
        fan = senders.selectExpr("node", "explode(sequence(0, coalesce(chunks, 1) - 1)) AS chunk", "value")
    else:
        fan = senders.selectExpr("node", "0 AS chunk", "value")
    fan = fan.selectExpr("named_struct('src', node, 'chunk', CAST(chunk AS INT)) AS key", "value")
    # Senders are at most the known nodes plus one row per extra hub chunk.
    row_bytes = STATE_ROW_BYTES + graph.id_bytes
    if known_nodes is not None and 0 <= (known_nodes + graph.chunk_rows) * row_bytes <= _broadcast_limit(graph.spark):
        fan = F.broadcast(fan)
    elif known_nodes is not None:
        # A sort-merge join can spill, and leaves the sorted edges where they are.
        fan = fan.hint("merge")
    return graph.edges.join(fan, "key").selectExpr("dst AS node", "value", "m")


def _advance(
    graph: Graph,
    state: DataFrame,
    constant: float,
    damping: float,
    known_nodes: int | None,
    add_vertices: bool,
    leap: float = 0.0,
) -> DataFrame:
    """One iteration: new state (node, score, prev_score, deg, chunks) from ``state``.

    ``constant`` is added to every node on top of its inflow. ``leap`` is a
    factor of :class:`Leaps`; no score then falls below the base score. A state without
    the out-degree columns (a start or a saved snapshot) gets them from the
    graph first. Only nodes with out-edges enter the join with the edges.
    Expressions are passed as SQL strings, which keeps the per-iteration
    planning cost to a few calls into the JVM. Sinks are the rows with a null
    out-degree.
    """
    if "deg" not in state.columns:
        state = state.select("node", "score").join(graph.degree, "node", "left")
    senders = state.where(F.col("deg").isNotNull())
    sent = along_edges(graph, senders.selectExpr("node", "chunks", f"(score * {_double(damping)}) / deg AS value"), known_nodes)
    none = "CAST(NULL AS DOUBLE)"
    static = ["CAST(NULL AS BIGINT) AS deg", "CAST(NULL AS INT) AS chunks"]
    shares = sent.selectExpr("node", "value * m AS share", f"{none} AS prev", *static)
    parts = [shares, state.selectExpr("node", f"{none} AS share", "score AS prev", "deg", "chunks")]
    if add_vertices:
        parts.append(graph.vertices().selectExpr("node", f"{none} AS share", f"{none} AS prev", "deg", "chunks"))
    msgs = reduce(DataFrame.union, parts)
    score = f"{_double(constant)} + coalesce(sum(share), 0.0D)"
    if leap:
        further = f"({score} - {_double(leap)} * max(prev)) / {_double(1 - leap)}"
        score = f"greatest({_double(base_score(damping))}, {further})"
    return msgs.groupBy("node").agg(
        F.expr(score).alias("score"),
        F.expr(f"coalesce(max(prev), {_double(NO_PREVIOUS)})").alias("prev_score"),
        F.max("deg").alias("deg"),
        F.max("chunks").alias("chunks"),
    )


def advance_state(
    graph: Graph,
    state: DataFrame,
    damping: float = DAMPING,
    leak: float | None = None,
) -> DataFrame:
    """Exactly one iteration from ``state`` (node, score): (node, score, prev_score).

    Every node of the state or of the graph gets a row; nodes new to the state
    get the no-previous marker. ``leak`` defaults to ``(N - sum score) / N``
    of the given state (computed with one global aggregate).
    """
    if leak is None:
        stats = state.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("t")).first()
        n, t = int(stats["n"]), float(stats["t"])
        leak = (n - t) / n if n > 0 else 0.0
    new = _advance(graph, state.select("node", "score"), base_score(damping) + leak, damping, None, True)
    return new.select("node", "score", "prev_score")


def pagerank_step(
    state: DataFrame, edges: DataFrame | Graph, leak: float | None = None, damping: float = DAMPING
) -> DataFrame:
    """One iteration over an edge table or a prepared graph (see :func:`advance_state`)."""
    if isinstance(edges, Graph):
        return advance_state(edges, state, damping, leak)
    return advance_state(prepare_graph(edges, persist=False), state, damping, leak)


def convergence_trace(edges: DataFrame | Graph, **options) -> DataFrame:
    """One row per iteration: iteration, max_change_rate, node_count, total_score, leak."""
    return pagerank(edges, **options).trace


def _check_args(damping: float, tol: float, max_iter: int) -> None:
    if not 0 <= damping < 1:
        raise ValueError("damping must satisfy 0 <= damping < 1")
    if tol < 0:
        raise ValueError("tol must be >= 0")
    if max_iter < 1:
        raise ValueError("max_iter must be >= 1")


def _run(
    graph: Graph,
    state: DataFrame,
    start: int,
    leak0: float,
    nodes0: int | None,
    damping: float,
    tol: float,
    max_iter: int,
    state_dir: str | None,
    add_vertices_first: bool,
    textbook: bool = False,
    sink_mass0: float = 0.0,
) -> RankResult:
    spark = graph.spark
    own_dir = state_dir is None
    state_dir = state_dir or fresh_dir(spark, "rank-state")
    base = base_score(damping)
    leak, nodes, sink_mass = leak0, nodes0, sink_mass0
    k, trace, converged = start, [], False
    change = 0.0
    leaps, leap = Leaps(damping), 0.0
    while k < max_iter:
        k += 1
        if textbook:
            constant = base + damping * (sink_mass / nodes if nodes else 0.0)
        else:
            constant = base + leak
        known = nodes if nodes is not None else graph.source_count
        new = _advance(graph, state, constant, damping, known, add_vertices_first and k == start + 1, leap)
        obs = Observation(f"rank-iteration-{k}")
        metrics = [
            F.coalesce(F.max(change_rate(F.col("score"), F.col("prev_score"))), F.lit(0.0)).alias("c"),
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("t"),
        ]
        if textbook:
            metrics.append(F.coalesce(F.sum(F.when(F.col("deg").isNull(), F.col("score"))), F.lit(0.0)).alias("dm"))
        path = snapshot_path(state_dir, k)
        new.observe(obs, *metrics).write.mode("overwrite").parquet(path)
        got = obs.get
        change, nodes, total = float(got["c"]), int(got["n"]), float(got["t"])
        sink_mass = float(got.get("dm", 0.0) or 0.0)
        leak = (nodes - total) / nodes if nodes > 0 else 0.0
        trace.append(
            {"iteration": k, "max_change_rate": change, "node_count": nodes, "total_score": total, "leak": leak}
        )
        if own_dir and k - 1 > start:
            remove_own_dir(spark, snapshot_path(state_dir, k - 1))
        state = spark.read.schema(new.schema).parquet(path)
        if change < tol and not leap:
            converged = True
            break
        # Only a fixed point may be reached by any way, and the last step is a plain one.
        leap = leaps.factor_after(change) if textbook and k + 1 < max_iter else 0.0
    if not trace:
        # Nothing to iterate (the start is already at the cap): publish the start state.
        converged = False
        path = snapshot_path(state_dir, k)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            state.select("node", "score", F.lit(NO_PREVIOUS).alias("prev_score")).write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    published = F.col("score") if textbook else F.col("score") + F.lit(leak)
    ranks = state.select("node", published.alias("score"))
    return RankResult(
        ranks=ranks,
        trace=trace_table(spark, trace),
        iterations=k,
        converged=converged,
        node_count=int(nodes or 0),
        leak=leak,
        state_dir=state_dir,
        trace_rows=trace,
    )


def pagerank(
    edges: DataFrame | Graph,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    hub_edges: int = HUB_EDGES,
) -> RankResult:
    """Rank every endpoint of ``edges`` (columns src, dst) until scores settle.

    ``tol=0`` runs exactly ``max_iter`` iterations. Each iteration's state is
    written under ``state_dir`` (a fresh folder under the checkpoint directory
    when omitted, keeping only the latest iteration).
    """
    _check_args(damping, tol, max_iter)
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges, num_partitions=num_partitions, hub_edges=hub_edges)
    start = graph.sources().select("node", F.lit(1.0).alias("score"), "deg", "chunks")
    try:
        return _run(graph, start, 0, 0.0, None, damping, tol, max_iter, state_dir, add_vertices_first=False)
    finally:
        if not isinstance(edges, Graph):
            graph.release()


def resume_pagerank(
    edges: DataFrame | Graph,
    saved_state: DataFrame,
    damping: float = DAMPING,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    hub_edges: int = HUB_EDGES,
) -> RankResult:
    """Continue a run from the highest iteration of ``saved_state``.

    ``saved_state`` has node, score and iteration columns (as written by a
    run's snapshots, read with partition discovery). Iteration numbers
    continue after the snapshot; nodes of the graph missing from the snapshot
    join with the no-previous marker.
    """
    _check_args(damping, tol, max_iter)
    last = saved_state.agg(F.max("iteration")).first()[0]
    if last is None:
        return pagerank(edges, damping, tol, max_iter, state_dir, num_partitions, hub_edges)
    last = int(last)
    state = saved_state.where(F.col("iteration") == F.lit(last)).select("node", "score")
    stats = state.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("t")).first()
    nodes, total = int(stats["n"]), float(stats["t"])
    leak = (nodes - total) / nodes if nodes > 0 else 0.0
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges, num_partitions=num_partitions, hub_edges=hub_edges)
    try:
        result = _run(graph, state, last, leak, nodes, damping, tol, max_iter, state_dir, add_vertices_first=True)
    finally:
        if not isinstance(edges, Graph):
            graph.release()
    if result.iterations == last:
        result.leak, result.node_count = leak, nodes
        result.ranks = state.select("node", (F.col("score") + F.lit(leak)).alias("score"))
    return result


def textbook_pagerank(
    edges: DataFrame | Graph,
    damping: float = DAMPING,
    tol: float = 1e-8,
    max_iter: int = 2000,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    hub_edges: int = HUB_EDGES,
) -> RankResult:
    """Standard random-surfer ranking, scaled to sum to the node count.

    Every node starts at 1.0; the score of nodes without out-links is spread
    evenly over all nodes within the same step:
    ``p(v) = (1 - d) + d * (sum over u -> v of p(u) / deg(u) + D / N)``.
    Iterates until the largest relative change is below ``tol``, and leaps ahead
    where the changes shrink steadily (see :class:`Leaps`).
    """
    _check_args(damping, tol, max_iter)
    graph = edges if isinstance(edges, Graph) else prepare_graph(edges, num_partitions=num_partitions, hub_edges=hub_edges)
    try:
        verts = graph.vertices()
        stats = verts.agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("deg").isNull(), F.lit(1))).alias("sinks")
        ).first()
        start = verts.select("node", F.lit(1.0).alias("score"), "deg", "chunks")
        return _run(
            graph,
            start,
            0,
            0.0,
            int(stats["n"]),
            damping,
            tol,
            max_iter,
            state_dir,
            add_vertices_first=False,
            textbook=True,
            sink_mass0=float(stats["sinks"]),
        )
    finally:
        if not isinstance(edges, Graph):
            graph.release()
