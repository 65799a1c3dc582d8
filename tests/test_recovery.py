"""Very heavy links, stopped runs, ids with odd characters, and other time zones."""

import pytest

from rankflow.operators.results import rank_positions
from rankflow.plans.pagerank import pagerank, prepare_graph, resume_pagerank
from rankflow.session import _fs_path
from rankflow.sources.writers import RANKS_SCHEMA, read_rank_folder, read_snapshots, write_ranks


def test_a_pair_may_stand_for_billions_of_links(spark):
    rows = [("a", "b", 3_000_000_000), ("a", "c", 1_000_000_000), ("b", "a", 1), ("c", "a", 1)]
    heavy = prepare_graph(spark.createDataFrame(rows, "src string, dst string, n long"), count="n")
    light = prepare_graph(spark.createDataFrame([(a, b, max(n // 10**9, 1)) for a, b, n in rows], "src string, dst string, n long"), count="n")
    found, want = ({r.node: r.score for r in pagerank(g).ranks.collect()} for g in (heavy, light))
    assert found == pytest.approx(want)


def test_unfinished_iterations_are_passed_over(spark, scratch):
    edges = spark.createDataFrame([(i, (i * 7 + 1) % 40) for i in range(40)] + [(i, 3) for i in range(20)], "src long, dst long")
    whole = pagerank(edges)
    pagerank(edges, max_iter=3, tol=0.0, state_dir=scratch)
    # What a job that was stopped while it wrote its fourth iteration leaves behind.
    spark.createDataFrame([(1, 9.0, 9.0)], "node long, score double, prev_score double").write.parquet(f"{scratch}/iteration=4")
    fs, mark = _fs_path(spark, f"{scratch}/iteration=4/_SUCCESS")
    fs.delete(mark, False)
    saved = read_snapshots(spark, scratch)
    assert {r.iteration for r in saved.select("iteration").distinct().collect()} == {1, 2, 3}
    resumed = resume_pagerank(edges, saved)
    assert resumed.iterations == whole.iterations
    assert {r.node: r.score for r in resumed.ranks.collect()} == pytest.approx({r.node: r.score for r in whole.ranks.collect()})


def test_resuming_at_the_cap_keeps_the_saved_state(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    first = pagerank(edges, max_iter=2, tol=0.0, state_dir=scratch)
    before = sorted(read_snapshots(spark, scratch).collect())
    again = resume_pagerank(edges, read_snapshots(spark, scratch), max_iter=2, state_dir=scratch)
    assert sorted(read_snapshots(spark, scratch).collect()) == before
    assert sorted(again.ranks.collect()) == sorted(first.ranks.collect())


def test_text_ids_are_written_as_given(spark, scratch):
    # Made-up ids with characters that CSV files quote or drop.
    ids = ['"a"', "b\\", "#c", "\x01", "d,e", "'", "é"]
    ranks = spark.createDataFrame([(x, float(i)) for i, x in enumerate(ids)], "node string, score double")
    write_ranks(ranks, f"{scratch}/all")
    assert {r.value for r in spark.read.text(f"{scratch}/all").collect()} == {f"{x}\t{float(i)}" for i, x in enumerate(ids)}
    schema = type(RANKS_SCHEMA)(ranks.schema.fields)
    assert sorted(read_rank_folder(spark, f"{scratch}/all", schema).collect()) == sorted(ranks.collect())


def test_positions_have_no_gaps_without_exchange_reuse(spark):
    ranks = spark.range(30_000).selectExpr("id as node", "cast(id % 977 as double) as score").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = sorted(r.position for r in rank_positions(ranks).select("position").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert found == list(range(1, 30_001))
