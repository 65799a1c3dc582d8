"""A small, independent NumPy statement of the ranking rule, for checks."""

from __future__ import annotations

import random
from collections import deque

import numpy as np


def rank(edges, damping=0.9, tol=0.01, max_iter=200):
    """Return ({node: score}, trace) for a list of (src, dst) edge rows."""
    if not edges:
        return {}, [(1, 0.0, 0, 0.0, 0.0)]
    src = np.array([e[0] for e in edges])
    dst = np.array([e[1] for e in edges])
    nodes, inv = np.unique(np.concatenate([src, dst]), return_inverse=True)
    n = len(nodes)
    s, t = inv[: len(src)], inv[len(src):]
    deg = np.bincount(s, minlength=n).astype(float)
    valued = np.zeros(n, bool)
    valued[s] = True
    r = np.where(valued, 1.0, 0.0)
    leak, trace = 0.0, []
    base = round(1 - damping, 12)
    for k in range(1, max_iter + 1):
        share = (r[s] * damping) / deg[s]
        new = base + leak + np.bincount(t, weights=share, minlength=n)
        prev = np.where(valued, r, -1000000.0)
        c = float(np.max(np.abs((new - prev) / prev)))
        r, valued = new, np.ones(n, bool)
        total = float(r.sum())
        leak = (n - total) / n
        trace.append((k, c, n, total, leak))
        if c < tol:
            break
    return dict(zip(nodes.tolist(), (r + leak).tolist())), trace


def textbook(edges, damping=0.9):
    """Exact standard PageRank scaled to sum N, by a dense linear solve."""
    src = np.array([e[0] for e in edges])
    dst = np.array([e[1] for e in edges])
    nodes, inv = np.unique(np.concatenate([src, dst]), return_inverse=True)
    n = len(nodes)
    s, t = inv[: len(src)], inv[len(src):]
    deg = np.bincount(s, minlength=n).astype(float)
    m = np.zeros((n, n))
    np.add.at(m, (t, s), 1.0 / deg[s])
    sinks = deg == 0
    m[:, sinks] += 1.0 / n
    a = np.eye(n) - damping * m
    p = np.linalg.solve(a, np.full(n, 1 - damping))
    return dict(zip(nodes.tolist(), p.tolist()))


def depths(edges, starts):
    """{node: links from the nearest start, or None}, by a search one node at a time."""
    targets = {}
    for src, dst in edges:
        targets.setdefault(src, []).append(dst)
    found, queue = dict.fromkeys(starts, 0), deque(starts)
    while queue:
        node = queue.popleft()
        for dst in targets.get(node, []):
            if dst not in found:
                found[dst] = found[node] + 1
                queue.append(dst)
    return {node: found.get(node) for edge in edges for node in edge}


def nearness(edges):
    """{node: sum of 1 / distance from all other nodes that lead to it}, by one search from each node."""
    targets, total = {}, {node: 0.0 for edge in edges for node in edge}
    for src, dst in edges:
        targets.setdefault(src, set()).add(dst)
    for start in targets:
        found, last, distance = {start}, {start}, 0
        while last:
            distance += 1
            last = set().union(*[targets.get(node, ()) for node in last]) - found
            found |= last
            for node in last:
                total[node] += 1 / distance
    return total


def exact_from_seeds(edges, seeds, damping=0.9):
    """The fixed point as stated: sinks return their score to the seeds, which also get all restarts."""
    nodes = sorted({node for edge in edges for node in edge})
    at = {node: i for i, node in enumerate(nodes)}
    n, moves = len(nodes), np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        moves[at[dst], at[src]] += 1
    start = np.zeros(n)
    start[[at[s] for s in seeds]] = 1 / len(seeds)
    sink = moves.sum(0) == 0
    moves = moves / np.where(sink, 1, moves.sum(0)) + np.outer(start, sink)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * moves, (1 - damping) * n * start)))


def some_links():
    """A made-up graph with hubs, sinks, repeated edges, self-loops, a long path, and parts that no path reaches."""
    rng = random.Random(2)
    out = [(rng.choice([0, 1, rng.randrange(60)]), rng.choice([0, rng.randrange(80)])) for _ in range(400)]
    out += [(100 + i, 101 + i) for i in range(12)] + [(5, 100), (200, 0), (200, 200), (300, 301), (301, 300)]
    return out + out[:30]


def regions(edges):
    """{node: (component, size, region)}, from what each node reaches."""
    def reach(pairs):
        targets = {}
        for src, dst in pairs:
            targets.setdefault(src, set()).add(dst)
        found = {}
        for start in {node for edge in edges for node in edge}:
            seen, last = {start}, {start}
            while last:
                last = set().union(*[targets.get(node, ()) for node in last]) - seen
                seen |= last
            found[start] = seen
        return found

    back = [(dst, src) for src, dst in edges]
    ahead, behind, around = reach(edges), reach(back), reach(edges + back)
    groups = {node: ahead[node] & behind[node] for node in ahead}
    core = min(groups.values(), key=lambda group: (-len(group), min(group)))
    one = min(core)
    return {
        node: (
            min(group),
            len(group),
            "core" if node in core else "in" if one in ahead[node] else "out" if one in behind[node]
            else "side" if one in around[node] else "island",
        )
        for node, group in groups.items()
    }
