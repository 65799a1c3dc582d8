"""Rankings that settle slowly, because some pages keep all their score."""

import numpy as np
import pytest

from rankflow.plans import personalized, refresh
from rankflow.plans.leaps import Leaps
from rankflow.plans.pagerank import textbook_pagerank

from model import exact_from_seeds, some_links, textbook

EDGES = "src long, dst long"
#: A page that only links to itself, and two that only link to each other.
KEPT = [(3, 900), (900, 900), (5, 901), (901, 902), (902, 901)]


@pytest.fixture
def steps(monkeypatch):
    """One entry for each step that passes scores on."""
    taken = []
    for module in (personalized, refresh):
        monkeypatch.setattr(module, "push", lambda *a, push=module.push, **b: taken.append(1) or push(*a, **b))
    return taken


def test_textbook_rank_leaps(spark):
    result = textbook_pagerank(spark.createDataFrame(some_links() + KEPT, EDGES), tol=1e-4)
    assert dict(map(tuple, result.ranks.collect())) == pytest.approx(textbook(some_links() + KEPT), rel=2e-3)
    assert result.converged and result.iterations < 55


@pytest.mark.parametrize(("shrinks", "most"), [([0.9, -0.9, 0.3], 50), ([0.9, 0.9j, -0.9j], 200)])
def test_leaps_end_where_they_do_not_pay(shrinks, most):
    """Parts of an error that shrink by these factors; plain steps take 175."""
    shrinks = np.array(shrinks)
    error, leaps, factor, steps = np.ones(3, complex), Leaps(0.9), 0.0, 0
    while factor or abs(error).max() > 1e-8:
        error = error * (shrinks - factor) / (1 - factor)
        steps += 1
        factor = leaps.factor_after(float(abs(error).max()))
    assert steps < most


def test_personalized_rank_leaps(spark, steps):
    edges = some_links() + KEPT
    found = personalized.personalized_rank(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(3,), (5,)], "node long"), error=2e-2)
    want = exact_from_seeds(edges, [3, 5])
    found = dict(map(tuple, found.collect()))
    assert found.keys() == want.keys()
    assert all(found[n] == pytest.approx(s, rel=2e-2, abs=1e-12) for n, s in want.items())
    assert len(steps) < 45


def test_refreshed_scores_leap(spark, steps):
    before, now = some_links() + KEPT, some_links()[20:] + KEPT + [(7, 900), (8, 901)]
    ranks = spark.createDataFrame(list(textbook(before).items()), "node long, score double")
    found = refresh.refresh_ranks(ranks, spark.createDataFrame(before, EDGES), spark.createDataFrame(now, EDGES), hold=1e-6)
    assert dict(map(tuple, found.collect())) == pytest.approx(textbook(now), rel=1e-4)
    assert len(steps) < 90
