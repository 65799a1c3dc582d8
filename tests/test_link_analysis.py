"""Refreshed scores, hubs and authorities, and clustering, against dense and plain models."""

import itertools
import random
from datetime import UTC, datetime

import numpy as np
import pytest

from rankflow.jobs.link_ranking import refresh_scores
from rankflow.operators.clustering import page_clustering
from rankflow.plans import harmonic
from rankflow.plans.harmonic import harmonic_centrality
from rankflow.plans.hubs import hubs_and_authorities
from rankflow.plans.refresh import refresh_ranks
from rankflow.plans.regions import web_regions

from model import nearness, regions, some_links, textbook

EDGES = "src long, dst long"


@pytest.fixture(scope="module")
def edges():
    return some_links()


def test_refreshed_scores(spark, edges):
    """New nodes and links, and links that went away."""
    now = edges[40:] + [(0, 500), (500, 3), (77, 0), (600, 601)]
    ranks = spark.createDataFrame(list(textbook(edges).items()), "node long, score double")
    found = refresh_ranks(ranks, spark.createDataFrame(edges, EDGES), spark.createDataFrame(now, EDGES))
    assert dict(map(tuple, found.collect())) == pytest.approx(textbook(now), rel=1e-5)


def test_nothing_to_refresh(spark, edges):
    """Scores that fit already take no steps, so a wide margin for held amounts changes nothing."""
    table = spark.createDataFrame(edges, EDGES)
    ranks = spark.createDataFrame(list(textbook(edges).items()), "node long, score double")
    found = refresh_ranks(ranks, table, table, hold=0.5)
    assert dict(map(tuple, found.collect())) == pytest.approx(textbook(edges), rel=1e-9)


def test_refresh_scores_job(spark, tmp_path):
    """Links of three days and repeated deliveries, made up; the last day brings new pages."""
    rng = random.Random(6)
    days = [datetime(2026, 1, d, 23, 59, 59, tzinfo=UTC) for d in (1, 2, 3)]
    links = [(i, rng.randrange(12), rng.randrange(12), days[i % 2]) for i in range(90)]
    links += [(100 + i, rng.randrange(15), rng.randrange(15), days[2]) for i in range(20)]
    rows = [(*link, link[3], None, None) for link in links + links[:9]] + [(999, None, 1, days[2], days[2], None, None)]
    schema = "link_id long, src long, dst long, seen_at timestamp, ingested_at timestamp, anchor string, rel string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/links.parquet")
    found = {r.node: (r.old_score, r.new_score) for r in refresh_scores(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    old, new = textbook([link[1:3] for link in links[:90]]), textbook([link[1:3] for link in links])
    assert {n: s for n, (s, _) in found.items() if s is not None} == pytest.approx(old, rel=1e-5)
    assert {n: s for n, (_, s) in found.items()} == pytest.approx(new, rel=1e-5)
    assert len(list((tmp_path / "out" / "new").glob("part-*"))) > 0


def test_refresh_from_nothing(spark):
    none, ranks = spark.createDataFrame([], EDGES), spark.createDataFrame([], "node long, score double")
    assert refresh_ranks(ranks, none, none).collect() == []
    found = refresh_ranks(ranks, none, spark.createDataFrame([(1, 2), (2, 1), (3, 1)], EDGES), hold=1e-4)
    assert dict(map(tuple, found.collect())) == pytest.approx(textbook([(1, 2), (2, 1), (3, 1)]), rel=1e-2)


def test_hubs_and_authorities(spark, edges):
    nodes = sorted({n for e in edges for n in e})
    links = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        links[nodes.index(src), nodes.index(dst)] += 1
    hub = np.ones(len(nodes))
    for _ in range(20):
        authority = links.T @ hub
        authority /= np.linalg.norm(authority)
        hub = links @ authority
        hub /= np.linalg.norm(hub)
    found = {r.node: (r.authority, r.hub) for r in hubs_and_authorities(spark.createDataFrame(edges, EDGES)).collect()}
    assert sorted(found) == nodes
    np.testing.assert_allclose([found[n] for n in nodes], np.column_stack([authority, hub]), atol=1e-12)
    assert hubs_and_authorities(spark.createDataFrame([], EDGES)).collect() == []


def test_page_clustering(spark, edges):
    near = {n: set() for e in edges for n in e}
    for src, dst in edges:
        if src != dst:
            near[src].add(dst)
            near[dst].add(src)
    want = set()
    for node, around in near.items():
        closed = sum(y in near[x] for x, y in itertools.combinations(around, 2))
        pairs = len(around) * (len(around) - 1) / 2
        want.add((node, len(around), closed, closed / pairs if pairs else None))
    assert set(map(tuple, page_clustering(spark.createDataFrame(edges, EDGES)).collect())) == want
    assert page_clustering(spark.createDataFrame([], EDGES)).collect() == []


def test_harmonic_centrality(spark, edges):
    found = dict(map(tuple, harmonic_centrality(spark.createDataFrame(edges, EDGES)).collect()))
    want = nearness(edges)
    assert found == {node: pytest.approx(exact, rel=0.01, abs=0) for node, exact in want.items()}
    assert 0.0 in found.values()
    assert harmonic_centrality(spark.createDataFrame([], EDGES)).collect() == []


def test_nearness_from_a_sample(spark, monkeypatch):
    """Sketches only count what leads to a page from outside the crowd, unless the sample is too small."""
    rng, sketched, plain = random.Random(3), [], harmonic._sketched
    monkeypatch.setattr(harmonic, "WORDS", 1)
    monkeypatch.setattr(harmonic, "_sketched", lambda graph, *args: sketched.append(graph.source_count) or plain(graph, *args))
    links = [(x, rng.randrange(300)) for x in range(300) for _ in range(5)] + [(400, 401), (401, 402), (402, 0), (5, 410), (411, 410)]
    want = nearness(links)
    for precision, most, rel in ((5, 2, 0.15), (16, 304, 0.01)):
        found = dict(map(tuple, harmonic_centrality(spark.createDataFrame(links, EDGES), precision).collect()))
        assert found == {node: pytest.approx(exact, rel=rel, abs=0) for node, exact in want.items()}
        assert max(sketched) == most
        assert found[402] == pytest.approx(1.5) and found[400] == 0


def test_web_regions(spark, edges):
    """With two small groups beside the core, and a way into it that is no part of it."""
    links = edges + [(400, 401), (401, 402), (402, 400), (402, 0), (410, 411), (411, 410), (0, 410), (420, 411)]
    found = {r.node: tuple(r)[1:] for r in web_regions(spark.createDataFrame(links, EDGES)).collect()}
    assert found == regions(links)
    assert {region for _, _, region in found.values()} == {"core", "in", "out", "side", "island"}
    assert web_regions(spark.createDataFrame([], EDGES)).collect() == []
