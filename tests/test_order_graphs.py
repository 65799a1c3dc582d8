"""Larger graphs projected from the order tables, with known outcomes.

Both ends share one id space, so the overlap creates cycles, self-loops and
sinks. Duplicate rows are kept: each is one more edge.
"""

import os

import pytest
from pyspark.sql import functions as F

from rankflow.operators.graph import sink_nodes, vertices
from rankflow.operators.results import top_k
from rankflow.plans.pagerank import pagerank


def table(spark, size, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, f"{name}.parquet"))


def purchase(spark, size):
    orders = table(spark, size, "orders").select("o_orderkey", "o_custkey")
    items = table(spark, size, "lineitem").select("l_orderkey", "l_partkey")
    return orders.join(items, F.col("o_orderkey") == F.col("l_orderkey")).select(
        F.col("o_custkey").cast("long").alias("src"), F.col("l_partkey").cast("long").alias("dst")
    )


def sourcing(spark, size):
    return table(spark, size, "lineitem").select(
        F.col("l_partkey").cast("long").alias("src"), F.col("l_suppkey").cast("long").alias("dst")
    )


def catalog(spark, size):
    return table(spark, size, "lineitem").select(
        F.col("l_suppkey").cast("long").alias("src"), F.col("l_partkey").cast("long").alias("dst")
    )


@pytest.mark.parametrize(
    "size, nodes, sinks, k, leak, top",
    [
        ("sf0.001", 200, 50, 6, 0.167045, [7, 144, 4, 83, 48, 113, 127, 58, 25, 195]),
        ("sf0.01", 2000, 500, 6, 0.170369, [558, 1182, 1520, 817, 1784, 1273, 722, 69, 555, 1086]),
    ],
)
def test_purchase_graph(spark, size, nodes, sinks, k, leak, top):
    edges = purchase(spark, size)
    assert vertices(edges).count() == nodes
    assert sink_nodes(edges).count() == sinks
    result = pagerank(edges)
    assert result.iterations == k and result.converged
    assert result.leak == pytest.approx(leak, abs=1e-6)
    best = top_k(result.ranks, 10).orderBy("position").collect()
    assert [r.node for r in best] == top
    total = result.ranks.agg(F.sum("score")).first()[0]
    assert total == pytest.approx(nodes, abs=1e-6)


def test_purchase_trace_sf001(spark):
    trace = pagerank(purchase(spark, "sf0.01")).trace.orderBy("iteration").collect()
    want = [
        (1, 1.000001, 1550.0, 0.225),
        (2, 0.385348, 1694.181761, 0.152909),
        (3, 0.089780, 1647.426972, 0.176287),
        (4, 0.032474, 1662.579566, 0.168710),
        (5, 0.010161, 1657.672564, 0.171164),
        (6, 0.003328, 1659.262358, 0.170369),
    ]
    assert len(trace) == len(want)
    for row, (it, c, total, leak) in zip(trace, want):
        assert row.iteration == it and row.node_count == 2000
        assert row.max_change_rate == pytest.approx(c, abs=1e-6)
        assert row.total_score == pytest.approx(total, abs=1e-6)
        assert row.leak == pytest.approx(leak, abs=1e-6)


def test_sourcing_graph_has_no_sinks(spark):
    result = pagerank(sourcing(spark, "sf0.001"))
    assert result.iterations == 4
    assert result.leak == pytest.approx(0.0, abs=1e-9)
    best = top_k(result.ranks, 1).first()
    assert (best.node, round(best.score, 6)) == (9, 21.392538)


def test_sink_heavy_graph_takes_long(spark):
    result = pagerank(catalog(spark, "sf0.001"))
    assert result.iterations == 112 and result.converged
    assert result.leak == pytest.approx(0.434671, abs=1e-6)
    best = top_k(result.ranks, 1).first()
    assert (best.node, round(best.score, 6)) == (7, 1.015606)
