"""The steps of one iteration, with values worked out by hand.

Links: 1 -> 2, 1 -> 3 and 2 -> 3; node 3 has no way out. With a damping of 0.9,
node 1 sends 0.45 to each of its targets and node 2 sends 0.9.
"""

import pytest

from rankflow.functions.ranking import NO_PREVIOUS
from rankflow.operators import ranking


def rows(table):
    return {r[0]: pytest.approx(tuple(r[1:])) for r in table.collect()}


def test_one_iteration_by_hand(spark):
    edges = spark.createDataFrame([(10, 1, 2), (11, 1, 3), (12, 2, 3)], "link_id long, src long, dst long")
    start = ranking.init_ranks(edges)
    assert rows(start) == {1: (1.0, NO_PREVIOUS), 2: (1.0, NO_PREVIOUS)}

    shares = ranking.contributions(start, edges)
    assert rows(shares.select("link_id", "share")) == {10: (0.45,), 11: (0.45,), 12: (0.9,)}
    arriving = ranking.inflow(shares)
    assert rows(arriving) == {2: (0.45,), 3: (1.35,)}

    state = ranking.update_ranks(start, arriving, edges=edges)
    assert rows(state) == {1: (0.1, 1.0), 2: (0.55, 1.0), 3: (1.45, NO_PREVIOUS)}
    assert rows(ranking.change_rates(state)) == {1: (0.9,), 2: (0.45,), 3: (1.00000145,)}

    saved = state.selectExpr("*", "1 AS iteration")
    assert rows(ranking.rank_stats(saved)) == {1: (1.00000145, 3, 2.1)}
    assert rows(ranking.leak_per_node(saved)) == {1: (0.3,)}
    assert rows(ranking.final_ranks(state)) == {1: (0.4,), 2: (0.85,), 3: (1.75,)}
