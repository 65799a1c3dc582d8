"""Related pages against a comparison of all pairs."""

import random

import pytest

from rankflow.operators.related import related_pages

EDGES = "src long, dst long"


def all_pairs(edges, k):
    linkers = {}
    for src, dst in edges:
        if src != dst:
            linkers.setdefault(dst, set()).add(src)
    out = set()
    for page, own in linkers.items():
        found = []
        for other, theirs in linkers.items():
            both = len(own & theirs)
            if other != page and 2 * both >= len(own | theirs):
                found.append((-both / len(own | theirs), -both, other))
        out |= {(page, i + 1, other, -both, -share) for i, (share, both, other) in enumerate(sorted(found)[:k])}
    return out


def alike(seed):
    """Groups of pages whose linkers differ a little, exact copies, and linkers of most pages."""
    rng = random.Random(seed)
    edges, page = [], 1000
    for _ in range(25):
        base = rng.sample(range(60), rng.choice([1, 1, 2, 3, 5, 9, 20]))
        for _ in range(rng.choice([1, 3, 14])):
            page += 1
            kept = [x for x in base if rng.random() < rng.choice([0.7, 0.9, 1.0])]
            edges += [(x, page) for x in kept + rng.sample(range(60), rng.choice([0, 0, 1, 2]))]
            edges += [(x, page) for x in (900, 901, 902) if rng.random() < 0.6]
    edges += edges[:50] + [(1001, 1001), (900, 900)]
    rng.shuffle(edges)
    return edges


@pytest.mark.parametrize("common", [0, 5, 128])
def test_related_pages(spark, common):
    edges = alike(common)
    found = related_pages(spark.createDataFrame(edges, EDGES), k=10, common=common).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == all_pairs(edges, 10)


def test_fewer_places_than_copies(spark):
    edges = alike(3)
    assert set(map(tuple, related_pages(spark.createDataFrame(edges, EDGES), k=2).collect())) == all_pairs(edges, 2)


def test_no_links(spark):
    assert related_pages(spark.createDataFrame([(1, 1)], EDGES)).collect() == []
