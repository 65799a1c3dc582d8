"""Small hand-checked graphs: scores, iteration counts and traces."""

import pytest

from rankflow.operators.results import top_k
from rankflow.plans.pagerank import pagerank

from model import rank

GOLDEN = {
    "G1": ([(1, 2), (2, 3), (3, 1)], 1, {1: 1.0, 2: 1.0, 3: 1.0}),
    "G2": ([(1, 2)], 15, {1: 0.798806906, 2: 1.201193094}),
    "G3": ([(1, 2), (1, 3), (2, 3), (3, 1), (4, 3)], 13, {1: 1.529441106, 2: 0.788248497, 3: 1.582310397, 4: 0.1}),
    "G4": ([(1, 2), (1, 2), (1, 3), (2, 2), (2, 1), (3, 1)], 11, {1: 1.140706625, 2: 1.419978150, 3: 0.439315225}),
    "G5": (
        [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4)],
        9,
        {1: 0.946392058, 2: 0.777056213, 3: 1.330159671, 4: 0.946392058},
    ),
    "G8": ([(1, 2), (2, 1), (9, 10), (10, 9)], 1, {1: 1.0, 2: 1.0, 9: 1.0, 10: 1.0}),
}


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_scores_and_iterations(spark, name):
    edges, k, expected = GOLDEN[name]
    result = pagerank(edges_df(spark, edges))
    got = {r.node: r.score for r in result.ranks.collect()}
    assert result.iterations == k
    assert result.converged
    assert got.keys() == expected.keys()
    for node, score in expected.items():
        assert got[node] == pytest.approx(score, abs=1e-8)
    assert sum(got.values()) == pytest.approx(len(got), abs=1e-9)


@pytest.mark.parametrize(
    "edges, rows",
    [
        ([(1, 2)], [(1, 1.000001, 2, 1.1, 0.45), (2, 4.5, 2, 1.19, 0.405), (3, 0.5625, 2, 1.505, 0.2475)]),
        (
            [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4)],
            [(1, 1.00000055, 4, 3.1, 0.225), (2, 0.777272727, 4, 3.595, 0.10125)],
        ),
    ],
)
def test_first_iterations_trace(spark, edges, rows):
    trace = pagerank(edges_df(spark, edges)).trace.orderBy("iteration").collect()
    for want, got in zip(rows, trace):
        assert got.iteration == want[0]
        assert got.max_change_rate == pytest.approx(want[1], abs=1e-8)
        assert got.node_count == want[2]
        assert got.total_score == pytest.approx(want[3], abs=1e-8)
        assert got.leak == pytest.approx(want[4], abs=1e-8)


def test_tie_at_the_cut_goes_to_smaller_ids(spark):
    edges = [(i, 0) for i in range(1, 12)]
    result = pagerank(edges_df(spark, edges))
    assert result.iterations == 57
    top = top_k(result.ranks, 10).orderBy("position").collect()
    assert [r.node for r in top] == list(range(10))
    assert top[0].score == pytest.approx(4.542959293, abs=1e-8)
    assert top[1].score == pytest.approx(0.677912792, abs=1e-8)


def test_cap_is_reported_and_scores_still_published(spark):
    edges = [(0, i) for i in range(1, 101)]
    result = pagerank(edges_df(spark, edges), max_iter=7)
    want, trace = rank(edges, max_iter=7)
    assert result.iterations == 7 and not result.converged
    got = {r.node: r.score for r in result.ranks.collect()}
    assert got == pytest.approx(want, abs=1e-9)
    assert result.trace_rows[-1]["max_change_rate"] == pytest.approx(trace[-1][1], rel=1e-9)


def test_padding_fills_ten_rows(spark):
    result = pagerank(edges_df(spark, GOLDEN["G8"][0]))
    padded = top_k(result.ranks, 10, pad=True).orderBy("position").collect()
    assert [r.position for r in padded] == list(range(1, 11))
    assert [r.node for r in padded[:4]] == [1, 2, 9, 10]
    assert all(r.node == 0 and r.score == 0.0 for r in padded[4:])
    assert top_k(result.ranks, 10).count() == 4


def test_empty_graph_gives_no_rows(spark):
    result = pagerank(edges_df(spark, []))
    assert result.iterations == 1
    assert result.ranks.count() == 0
    assert top_k(result.ranks, 10, pad=True).count() == 0


def test_hub_split_gives_the_same_scores(spark):
    edges = [(1, i) for i in range(2, 40)] + [(i, 1) for i in range(2, 40, 3)] + [(5, 7), (7, 5)]
    plain = {r.node: r.score for r in pagerank(edges_df(spark, edges)).ranks.collect()}
    split = pagerank(edges_df(spark, edges), hub_edges=4)
    assert {r.node: r.score for r in split.ranks.collect()} == pytest.approx(plain, abs=1e-12)


def test_bad_arguments_are_rejected(spark):
    df = edges_df(spark, [(1, 2)])
    for kwargs in ({"damping": 1.0}, {"tol": -1}, {"max_iter": 0}):
        with pytest.raises(ValueError):
            pagerank(df, **kwargs)
