"""Searches and rankings from given pages, against plain Python and a dense solution."""

import pytest

from rankflow.plans.click_depth import click_depth
from rankflow.plans.pagerank import prepare_graph
from rankflow.plans.personalized import personalized_rank

from model import depths, exact_from_seeds, some_links

EDGES = "src long, dst long"


@pytest.fixture(scope="module")
def edges():
    return some_links()


@pytest.mark.parametrize("starts", [[0], [101, 300], [999]])
def test_click_depth(spark, edges, starts):
    graph = spark.createDataFrame(edges, EDGES).repartition(3)
    found = click_depth(graph, spark.createDataFrame([(s,) for s in starts], "node long"))
    want = depths(edges, starts)
    want.pop(999, None)
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


def test_click_depth_through_a_split_hub(spark, edges):
    graph = prepare_graph(spark.createDataFrame(edges, EDGES), hub_edges=5)
    try:
        assert graph.hub_count
        found = click_depth(graph, spark.createDataFrame([(0,)], "node long"))
        assert dict(map(tuple, found.collect())) == depths(edges, [0])
    finally:
        graph.release()


@pytest.mark.parametrize("seeds", [[0], [3, 100, 301]])
def test_personalized_rank(spark, edges, seeds):
    found = personalized_rank(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(s,) for s in seeds], "node long"))
    found, want = dict(map(tuple, found.collect())), exact_from_seeds(edges, seeds)
    assert found.keys() == want.keys()
    assert sum(found.values()) == pytest.approx(len(want))
    for node, score in want.items():
        assert found[node] == pytest.approx(score, rel=1e-4, abs=0 if score > 1e-12 else 1e-12)


def test_no_edges_and_no_seeds(spark):
    none, node = spark.createDataFrame([], EDGES), spark.createDataFrame([(1,)], "node long")
    assert click_depth(none, node).collect() == personalized_rank(none, node).collect() == []
    one = spark.createDataFrame([(1, 2)], EDGES)
    assert sorted(map(tuple, personalized_rank(one, node.where("false")).collect())) == [(1, 0.0), (2, 0.0)]
