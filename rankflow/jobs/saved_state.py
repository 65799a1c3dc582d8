"""Jobs on iteration snapshots of a ranking run (table saved_state) together
with the crawler link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.ranking import MAX_ITERATIONS, TOLERANCE
from rankflow.jobs.link_graph import CLEAN_LINK_ROWS_SQL, LINK_EDGES_SQL, link_edges
from rankflow.jobs.sql import rank_rule_sql
from rankflow.operators import ranking, results
from rankflow.plans.pagerank import advance_state, prepare_graph, resume_pagerank
from rankflow.session import fresh_dir
from rankflow.sources import links as link_feed
from rankflow.sources.writers import read_rank_folder, snapshot_state as save_snapshot, write_ranks, write_top_k
from rankflow.tables import load


def saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "saved_state")


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.latest_state(saved(spark, data_dir))


def check_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    s = saved(spark, data_dir)
    last = ranking.latest_iteration(s)
    state = s.where(F.col("iteration") == F.lit(last))
    return ranking.check_state(state, last if last is not None else 0, TOLERANCE, MAX_ITERATIONS)


def resume_ranking(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Continue the saved run to the stop test; saves new iterations under
    ``state/`` and writes ``all/`` and ``top10/``."""
    out = output_dir or fresh_dir(spark, "resume")
    result = resume_pagerank(link_edges(spark, data_dir), saved(spark, data_dir), state_dir=f"{out}/state")
    write_ranks(result.ranks, f"{out}/all")
    write_top_k(results.top_k(result.ranks, k=10), f"{out}/top10")
    return read_rank_folder(spark, f"{out}/all")


def snapshot_state(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the latest state under its iteration and read it back; without saved rows, an empty iteration 0."""
    s = saved(spark, data_dir)
    last = ranking.latest_iteration(s) or 0
    root = output_dir or fresh_dir(spark, "snapshots")
    state = s.where(F.col("iteration") == F.lit(last))
    return save_snapshot(state, root, last).select("node", "score", "prev_score", "iteration")


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the latest state by one iteration; without saved rows, the nodes of the graph enter at iteration 1."""
    s = saved(spark, data_dir)
    last = ranking.latest_iteration(s) or 0
    state = s.where(F.col("iteration") == F.lit(last)).select("node", "score")
    graph = prepare_graph(link_edges(spark, data_dir))
    out = fresh_dir(spark, "rank-step")
    try:
        advance_state(graph, state).write.parquet(out)
    finally:
        graph.release()
    return spark.read.parquet(out).select(
        "node", "score", "prev_score", F.lit(last + 1).cast("int").alias("iteration")
    )


def snapshot_score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_delta(saved(spark, data_dir))


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = link_feed.clean_links(load(spark, data_dir, "links")).links.select("link_id", "src", "dst")
    return ranking.contributions(latest(spark, data_dir), edges)


def inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.inflow(contributions(spark, data_dir))


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.init_ranks(link_edges(spark, data_dir))


def update_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First iteration from the starting state (leak 0), composed from the
    start, contribution, inflow and update operators."""
    edges = link_edges(spark, data_dir)
    start = ranking.init_ranks(edges)
    arriving = ranking.inflow(ranking.contributions(start, edges))
    return ranking.update_ranks(start, arriving, leak_value=0.0, edges=edges)


def change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.change_rates(latest(spark, data_dir))


def rank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_stats(saved(spark, data_dir))


def leak_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.leak_per_node(saved(spark, data_dir))


def final_ranks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Published scores of the latest snapshot, written ordered by node."""
    out = output_dir or fresh_dir(spark, "final-ranks")
    write_ranks(ranking.final_ranks(latest(spark, data_dir)), out, ordered=True)
    return read_rank_folder(spark, out)



# DuckDB statements of the results above, over the tables as views.

_LATEST = "SELECT * FROM saved_state WHERE iteration = (SELECT max(iteration) FROM saved_state)"

CHECK_SNAPSHOT_SQL = f"""
WITH s AS ({_LATEST}),
a AS (SELECT any_value(iteration) AS iteration, coalesce(max(abs((score - prev_score) / prev_score)), 0.0) AS c,
             count(*)::BIGINT AS n, coalesce(sum(score), 0.0) AS t FROM s)
SELECT iteration::INTEGER AS iteration, c AS max_change_rate, n AS node_count, t AS total_score,
       (n - t) / n AS leak, c < 0.01 OR iteration >= 200 AS stop
FROM a
"""

SNAPSHOT_STATE_SQL = f"SELECT node, score, prev_score, iteration FROM ({_LATEST})"

CHANGE_RATES_SQL = f"SELECT node, abs((score - prev_score) / prev_score) AS change_rate FROM ({_LATEST})"

RANK_STATS_SQL = """
SELECT iteration, max(abs((score - prev_score) / prev_score)) AS max_change_rate,
       count(*)::BIGINT AS node_count, sum(score) AS total_score
FROM saved_state GROUP BY iteration
"""

LEAK_PER_NODE_SQL = "SELECT iteration, (count(*) - sum(score)) / count(*) AS leak FROM saved_state GROUP BY iteration"

FINAL_RANKS_SQL = f"""
WITH s AS ({_LATEST}) SELECT node, score + ((SELECT count(*) FROM s) - (SELECT sum(score) FROM s)) / (SELECT count(*) FROM s) AS score FROM s
"""

CONTRIBUTIONS_SQL = f"""
WITH e AS ({CLEAN_LINK_ROWS_SQL}), d AS (SELECT src, count(*) AS deg FROM e GROUP BY src), s AS ({_LATEST})
SELECT e.link_id, e.src, e.dst, (s.score * 0.9) / d.deg AS share
FROM e JOIN d USING (src) JOIN s ON s.node = e.src
"""

INFLOW_SQL = f"SELECT dst AS node, sum(share) AS inflow FROM ({CONTRIBUTIONS_SQL}) GROUP BY dst"

INIT_RANKS_SQL = f"""
SELECT DISTINCT src AS node, 1.0::DOUBLE AS score, -1000000.0::DOUBLE AS prev_score FROM ({LINK_EDGES_SQL})
"""

_STEP = f"""
WITH e AS ({LINK_EDGES_SQL}), d AS (SELECT src, count(*) AS deg FROM e GROUP BY src), s AS (__STATE__),
lk AS (SELECT (count(*) - sum(score)) / count(*) AS leak FROM s),
nodes AS (SELECT node FROM s UNION SELECT src FROM e UNION SELECT dst FROM e),
inf AS (SELECT e.dst AS node, sum((s.score * 0.9) / d.deg) AS inflow FROM e JOIN d USING (src) JOIN s ON s.node = e.src GROUP BY e.dst)
SELECT n.node, 0.1 + (SELECT leak FROM lk) + coalesce(i.inflow, 0.0) AS score,
       coalesce(s.score, -1000000.0) AS prev_score __EXTRA__
FROM nodes n LEFT JOIN inf i USING (node) LEFT JOIN s USING (node)
"""

RANK_STEP_SQL = _STEP.replace("__STATE__", f"SELECT node, score FROM ({_LATEST})").replace(
    "__EXTRA__", ", ((SELECT max(iteration) FROM saved_state) + 1)::INTEGER AS iteration"
)

UPDATE_RANKS_SQL = _STEP.replace(
    "__STATE__", f"SELECT DISTINCT src AS node, 1.0::DOUBLE AS score FROM ({LINK_EDGES_SQL})"
).replace("__EXTRA__", "").replace("(SELECT leak FROM lk)", "0.0")

RESUME_RANKING_SQL = rank_rule_sql(
    f"SELECT src, dst, 1 AS m FROM ({LINK_EDGES_SQL})",
    start=f"""
WITH s AS ({_LATEST}), lk AS (SELECT (count(*) - sum(score)) / count(*) AS leak FROM s)
SELECT iteration AS k, node, score, (SELECT leak FROM lk) AS leak FROM s
UNION ALL
SELECT (SELECT max(iteration) FROM s), v.node, NULL, (SELECT leak FROM lk)
FROM (SELECT src AS node FROM ({LINK_EDGES_SQL}) UNION SELECT dst FROM ({LINK_EDGES_SQL})) v
WHERE v.node NOT IN (SELECT node FROM s)
""",
)

SNAPSHOT_SCORE_DELTA_SQL = """
    WITH last AS (SELECT DISTINCT iteration FROM saved_state ORDER BY 1 DESC LIMIT 2),
    new AS (SELECT node, score FROM saved_state WHERE iteration = (SELECT max(iteration) FROM last)),
    old AS (SELECT node, score FROM saved_state WHERE iteration = (SELECT min(iteration) FROM last))
    SELECT node, old.score AS old_score, new.score AS new_score, new.score - old.score AS score_delta
    FROM old FULL JOIN new USING (node) WHERE (SELECT count(*) FROM last) = 2
"""
