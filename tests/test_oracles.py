"""Every job with a DuckDB statement of its result, compared on real tables.

The statements live beside the jobs as ``<JOB>_SQL`` constants. The data
folder comes from TEST_DATA_DIR (holding sf0.001, sf0.01, sf0.1 and odd).
"""

import inspect
import os

import pytest

from rankflow.jobs import edge_files, link_graph, link_ranking, saved_state

from oracle import compare, duck

MODULES = (link_graph, link_ranking, edge_files, saved_state)
ORDERED = {"sort_ranks"}
LOOSE = {"textbook_rank": 1e-6}


def cases():
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    yield attr[:-4].lower(), job, getattr(module, attr)


CASES = {name: (job, sql) for name, job, sql in cases()}


def data(size):
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sf001(spark, name):
    job, sql = CASES[name]
    diff = compare(job(spark, data("sf0.01")), duck(data("sf0.01")), sql, name in ORDERED, rel=LOOSE.get(name, 1e-9))
    assert diff is None, diff


FAST = sorted(n for n in CASES if "rank" not in n and "trace" not in n and "top" not in n and "host_rank" != n)


@pytest.mark.parametrize("name", FAST)
def test_matches_oracle_on_odd_rows(spark, name):
    job, sql = CASES[name]
    diff = compare(job(spark, data("odd")), duck(data("odd")), sql, name in ORDERED)
    assert diff is None, diff


def test_link_rank_on_odd_rows(spark):
    job, sql = CASES["link_rank"]
    assert compare(job(spark, data("odd")), duck(data("odd")), sql) is None


#: Approximate jobs, and those compared with models written in Python.
WITHOUT_STATEMENT = {
    "approx_node_count", "score_quantiles_approx",
    "click_depth", "harmonic_centrality", "hubs_and_authorities", "personalized_rank", "refresh_scores", "web_regions",
}
#: Tables that jobs read or share.
INPUTS = {"latest", "lines", "published_scores", "rank_link_graph", "saved"}


def test_every_job_has_a_statement_or_a_model():
    jobs = {
        name
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
    assert jobs - set(CASES) == WITHOUT_STATEMENT | INPUTS


def test_hub_split_on_real_links_matches_oracle(spark):
    """Force every source with more than 20 out-links to be split over chunks."""
    from rankflow.jobs.link_graph import link_edges
    from rankflow.plans.pagerank import pagerank, prepare_graph

    graph = prepare_graph(link_edges(spark, data("sf0.01")), hub_edges=20)
    try:
        assert graph.hub_count > 0
        ranks = pagerank(graph).ranks
        assert compare(ranks, duck(data("sf0.01")), link_ranking.LINK_RANK_SQL) is None
    finally:
        graph.release()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_node_count_within_five_percent(spark, size):
    exact = duck(data(size)).execute(f"SELECT count(*) FROM ({link_graph.EDGE_VERTICES_SQL})").fetchone()[0]
    estimate = link_graph.approx_node_count(spark, data(size)).first().node_count
    assert abs(estimate - exact) <= 0.05 * exact


def test_score_quantiles_within_rank_error(spark):
    scores = sorted(r[0] for r in duck(data("sf0.01")).execute(f"SELECT score FROM ({link_ranking.LINK_RANK_SQL})").fetchall())
    n = len(scores)
    rows = link_ranking.score_quantiles_approx(spark, data("sf0.01")).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        # Positions (1-based) in the ascending list whose score matches within rounding.
        hits = [i + 1 for i, s in enumerate(scores) if abs(s - r.score) <= 1e-9 * max(1.0, abs(s))]
        assert hits, r
        assert min(abs(i - r.q * n) for i in hits) <= 0.001 * n + 1


@pytest.mark.parametrize("name", ["rank_edge_files", "host_rank", "resume_ranking", "top_pages_per_host"])
def test_ranking_jobs_on_odd_rows(spark, name):
    job, sql = CASES[name]
    assert compare(job(spark, data("odd")), duck(data("odd")), sql) is None
