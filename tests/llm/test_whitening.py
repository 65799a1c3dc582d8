"""Whitening against numpy, on made-up vectors with odd ones among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def plain(vectors, steps=256, components=4):
    x = np.floor(steps * vectors.astype(np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = (centred**2).sum() / n
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, total)) for row in x]
    return n, exact, (x - total / n) @ axes / np.sqrt(values), values / trace


@pytest.fixture(scope="module")
def vectors():
    """Made up: correlated entries, many copies of one vector, and one at the mean's place."""
    rng = np.random.default_rng(5)
    made = rng.normal(size=(3000, 7)) @ rng.normal(size=(7, 7)) / 4
    made[1000:1900] = made[0]
    return made


def test_equals_numpy(spark, vectors):
    odd = [(-1, None), (-2, [None] * 7), (-3, [float("nan")] + [0.0] * 6), (-4, [float("-inf")] * 7)]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    table = table.withColumn("x", F.lit("own")).withColumn("at", F.lit(1)).withColumn("label", F.lit(None))
    found = sorted(whiten(table).collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    assert {(r.x, r["at"], r.label) for r in found} == {("own", 1, None)}
    n, deviation, whitened, explained = plain(vectors)
    assert {r.n for r in found} == {n}
    assert [int(r.deviation) for r in found] == deviation
    got = np.array([r.whitened for r in found])
    got *= np.sign((got * whitened).sum(0))
    np.testing.assert_allclose(got, whitened, atol=1e-9)
    np.testing.assert_allclose(found[0].explained, explained, rtol=1e-9)
    assert found[0].identity_error < 1e-9


@pytest.mark.parametrize("rows, n, sizes", [
    ([], None, []),
    ([(1, None)], None, []),
    ([(1, []), (2, [])], 1, [0, 0]),
    ([(1, [0.5, 1.0]), (1, [0.5, 1.0])], 1, [0, 0]),
    ([(1, [0.5, 1.0]), (2, [0.5])], 2, [1, 1]),
    ([(1, [1.0, 1.0]), (2, [-1.0, 1.0]), (3, [0.0, 1.0])], 3, [1, 1, 1]),
])
def test_few_vectors(spark, rows, n, sizes):
    """No rows, empty and equal vectors, a missing end, and a dimension without variance."""
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [len(r.whitened) for r in found] == sizes
    assert all(r.n == n and r.identity_error < 1e-12 for r in found)
