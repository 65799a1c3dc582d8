"""Random multigraphs against the NumPy model of the ranking rule."""

import random

import pytest

from rankflow.plans.pagerank import pagerank, textbook_pagerank

from model import rank, textbook


def random_graph(seed, nodes=12, edges=30):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


def scores(result):
    return {r.node: r.score for r in result.ranks.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_model(spark, seed):
    edges = random_graph(seed)
    want, trace = rank(edges)
    result = pagerank(spark.createDataFrame(edges, "src long, dst long"))
    assert result.iterations == len(trace)
    assert scores(result) == pytest.approx(want, abs=1e-9)
    assert sum(scores(result).values()) == pytest.approx(len(want), abs=1e-9)


def test_doubling_edges_and_reordering_change_nothing(spark):
    edges = random_graph(7)
    base = scores(pagerank(spark.createDataFrame(edges, "src long, dst long")))
    doubled = list(reversed(edges + edges))
    again = pagerank(spark.createDataFrame(doubled, "src long, dst long").repartition(5))
    assert scores(again) == pytest.approx(base, abs=1e-12)


def test_relabelling_only_relabels(spark):
    edges = random_graph(11)
    base = scores(pagerank(spark.createDataFrame(edges, "src long, dst long")))
    named = [(f"n{a}", f"n{b}") for a, b in edges]
    text = scores(pagerank(spark.createDataFrame(named, "src string, dst string")))
    assert text == pytest.approx({f"n{k}": v for k, v in base.items()}, abs=1e-12)


def test_textbook_rank_is_the_exact_fixed_point(spark):
    edges = random_graph(5, nodes=10, edges=18)
    want = textbook(edges)
    got = scores(textbook_pagerank(spark.createDataFrame(edges, "src long, dst long")))
    assert got.keys() == want.keys()
    for node, p in want.items():
        assert got[node] == pytest.approx(p, rel=1e-8)



def test_late_leak_fixed_point_is_shifted_textbook_rank(spark):
    # At convergence every node receives the same constant, so
    # score = (1 - L) * p + L with p the textbook vector and L the last leak.
    edges = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4)]
    result = pagerank(spark.createDataFrame(edges, "src long, dst long"), tol=1e-9, max_iter=200)
    p = textbook(edges)
    got = scores(result)
    for node, value in p.items():
        assert got[node] == pytest.approx((1 - result.leak) * value + result.leak, abs=1e-8)
