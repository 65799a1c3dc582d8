"""Physical plans: no Python evaluation, distributed top-k, pruned scans,
and an iteration plan that leaves the cached edge table in place."""

from pyspark.sql import functions as F

from rankflow.operators.ranking import contributions
from rankflow.operators.results import rank_positions, top_k
from rankflow.plans.pagerank import _advance, prepare_graph
from rankflow.sources.edge_lines import read_lines
from rankflow.sources.links import clean_links


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_distributed_top_k(spark):
    ranks = spark.range(1000).selectExpr("id AS node", "CAST(id % 17 AS DOUBLE) AS score")
    p = plan(top_k(ranks, 10))
    assert "TakeOrderedAndProject" in p
    assert "EvalPython" not in p


def test_positions_never_use_a_single_partition_window(spark):
    ranks = spark.range(1000).selectExpr("id AS node", "CAST(id % 17 AS DOUBLE) AS score")
    out = rank_positions(ranks, num_partitions=4)
    lines = plan(out).splitlines()
    # The only single-partition exchange carries the per-partition counts.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_part" in lines[i + 1]
    rows = sorted(out.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 1001))
    assert all((a.score, -a.node) > (b.score, -b.node) for a, b in zip(rows, rows[1:]))


def test_link_scan_reads_only_needed_columns(spark, tmp_path):
    path = str(tmp_path / "links")
    spark.createDataFrame(
        [(1, 2, 3, None, None, "a", None)],
        "link_id long, src long, dst long, seen_at timestamp, ingested_at timestamp, anchor string, rel string",
    ).write.parquet(path)
    edges = clean_links(spark.read.parquet(path)).links.select("src", "dst")
    p = plan(edges)
    assert "ReadSchema: struct<link_id:bigint,src:bigint,dst:bigint>" in p
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in p


def test_iteration_does_not_move_the_cached_edges(spark):
    edges = spark.createDataFrame([(i, (i * 7) % 50) for i in range(200)], "src long, dst long")
    graph = prepare_graph(edges, num_partitions=4)
    try:
        state = graph.sources().selectExpr("node", "1.0 AS score")
        for known in (10, 10**9):
            lines = plan(_advance(graph, state, 0.1, 0.9, known, False)).splitlines()
            scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line and "key#" in line and "dst#" in line)
            # No exchange sits between the cached edge scan and its join.
            join = max(i for i in range(scan) if "Join" in lines[i])
            assert not any("Exchange" in line for line in lines[join:scan])
            assert not any("EvalPython" in line for line in lines)
    finally:
        graph.release()


def test_per_group_top_list_limits_before_the_shuffle(spark):
    from rankflow.operators.results import top_per_group

    df = spark.range(10000).selectExpr("CAST(id % 7 AS STRING) AS host", "id AS node", "CAST(id % 13 AS DOUBLE) AS score")
    p = top_per_group(df, "host", 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p and "Partial" in p


def test_plan_does_not_grow_with_iterations(spark):
    from rankflow.plans.pagerank import pagerank

    edges = spark.createDataFrame([(i, (i * 3) % 20) for i in range(40)], "src long, dst long")
    short = pagerank(edges, tol=0.0, max_iter=2).ranks
    long = pagerank(edges, tol=0.0, max_iter=9).ranks
    assert len(plan(short).splitlines()) == len(plan(long).splitlines())


def test_link_jobs_read_the_feed_once(spark):
    import os

    from rankflow.jobs import link_graph, saved_state

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs = [
        link_graph.in_degrees,
        link_graph.out_degrees,
        link_graph.sink_nodes,
        link_graph.source_only_nodes,
        link_graph.approx_top_in_degree,
        saved_state.contributions,
    ]
    for job in jobs:
        df = job(spark, data)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        scans = [line for line in final.splitlines() if "FileScan parquet" in line and "links.parquet" in line]
        assert len(scans) == 1, job.__name__


def test_numbering_lines_leaves_the_text_in_place(spark, tmp_path):
    """Text above the broadcast limit is not shuffled to meet the few line offsets."""
    (tmp_path / "edges.txt").write_text("".join(f"{i} {i + 1}\n" for i in range(50_000)))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        lines = read_lines(spark, str(tmp_path))
        p = plan(lines)
        assert "BroadcastHashJoin" in p
        assert "Exchange hashpartitioning" not in p
        assert lines.where("value <> concat(line_no - 1, ' ', line_no)").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_contributions_of_a_dominant_source_spread_over_tasks(spark):
    """Nine of ten edges leave node 0; the shares are those worked out by hand."""
    rows = [(i, 0, i % 700) for i in range(9000)] + [(9000 + i, 1 + i % 100, 0) for i in range(1000)]
    edges = spark.createDataFrame(rows, "link_id long, src long, dst long")
    state = spark.createDataFrame([(i, 2.0) for i in range(51)], "node long, score double")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = contributions(state, edges, damping=0.5, hub_edges=500)
        tasks = found.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(r["count"] for r in tasks) < 5000
        shares = {r.link_id: (r.src, r.dst, r.share) for r in found.collect()}
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert shares == {i: (s, d, 1.0 / 9000 if s == 0 else 0.1) for i, s, d in rows if s <= 50}
