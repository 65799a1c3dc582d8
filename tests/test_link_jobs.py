"""End-to-end crawler-feed jobs: their written tables and resumability."""

import os

import pytest
from pyspark.sql import functions as F

from rankflow.jobs import link_graph, link_ranking
from rankflow.operators.backlinks import anchor_terms
from rankflow.plans.pagerank import resume_pagerank
from rankflow.sources.writers import read_rank_folder, read_snapshots, read_top_file

from model import depths, exact_from_seeds
from oracle import duck


def data(size):
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def test_clean_links_writes_table_and_quarantine(spark, tmp_path):
    out = str(tmp_path / "clean")
    clean = link_graph.clean_links(spark, data("odd"), out)
    links = spark.read.parquet(os.path.join(data("odd"), "links.parquet"))
    missing = links.where(F.col("src").isNull() | F.col("dst").isNull())
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == missing.count() > 0
    assert clean.count() == clean.select("link_id").distinct().count()
    assert clean.where(F.col("src").isNull() | F.col("dst").isNull()).count() == 0


def test_rank_links_saves_every_iteration_and_resumes(spark, tmp_path):
    out = str(tmp_path / "run")
    ranks = {r.node: r.score for r in link_ranking.rank_links(spark, data("sf0.001"), out).collect()}
    outcome = spark.read.parquet(os.path.join(out, "outcome")).first()
    saved = read_snapshots(spark, os.path.join(out, "state"))
    iterations = sorted(r.iteration for r in saved.select("iteration").distinct().collect())
    assert iterations == list(range(1, outcome.iterations + 1))
    assert len(read_top_file(spark, os.path.join(out, "top10")).collect()) == 10
    # A run stopped after iteration 3 continues to the same scores.
    edges = spark.read.parquet(os.path.join(out, "clean")).select("src", "dst")
    resumed = resume_pagerank(edges, saved.where(F.col("iteration") <= 3))
    assert resumed.iterations == outcome.iterations
    assert {r.node: r.score for r in resumed.ranks.collect()} == pytest.approx(ranks, abs=1e-12)
    assert read_rank_folder(spark, os.path.join(out, "all")).count() == len(ranks)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_paths_on_real_links(spark, data_dir, size):
    """Depths and personalized scores of the cleaned links, against plain Python and a dense solution."""
    folder = os.path.join(data_dir, size)
    edges = duck(folder).execute(f"SELECT src, dst FROM ({link_graph.LINK_EDGES_SQL})").fetchall()
    top = [r.node for r in link_graph.top_in_degree(spark, folder).collect()]
    assert dict(map(tuple, link_ranking.click_depth(spark, folder).collect())) == depths(edges, top[:1])
    found, want = dict(map(tuple, link_ranking.personalized_rank(spark, folder).collect())), exact_from_seeds(edges, top)
    assert found.keys() == want.keys()
    assert all(found[n] == pytest.approx(s, rel=1e-4, abs=1e-12) for n, s in want.items())


def test_anchor_words(spark):
    """Made-up anchors: case, accents, marks, digits, repeated words, and none at all."""
    anchors = ["Read MORE, more!", "read", None, " -- ", "Éa\u0301 x2", "\u00c9a\u0301"]
    links = spark.createDataFrame([(7, a) for a in anchors] + [(8, "read")], "dst long, anchor string")
    found = {(r.term, r.node): r.link_count for r in anchor_terms(links).collect()}
    assert found == {("read", 7): 2, ("more", 7): 1, ("\u00e9a\u0301", 7): 2, ("x2", 7): 1, ("read", 8): 1}
