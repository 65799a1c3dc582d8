"""The url filter against a plain tree in Python, on made-up urls."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankflow.llm.url_filter import Rule, judge_urls

RULES = [
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule_of(host, path):
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def differ(a, b, apart=3.0):
    if not a[1] or not b[1]:
        return False
    share = (a[2] + b[2]) / (a[1] + b[1])
    return (a[2] / a[1] - b[2] / b[1]) ** 2 > apart**2 * share * (1 - share) * (1 / a[1] + 1 / b[1])


def tree(paths, limit):
    """paths: segments to [n, known, rejected]. Returns each path's template, and the smoothed shares of templates."""
    templates = dict.fromkeys(paths, ())
    for level in range(max(map(len, paths))):
        nodes = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
        for segments, counts in paths.items():
            if len(segments) > level:
                node = nodes[templates[segments]][segments[level]]
                node[:] = [a + b for a, b in zip(node, counts)]
        branch = {}
        for template, below in nodes.items():
            whole = [sum(c[i] for c in below.values()) for i in range(3)]
            own = [
                (c[2] / c[1], s, c)
                for s, c in below.items()
                if c[0] >= 10 and c[0] >= 0.02 * whole[0] and differ(c, [a - b for a, b in zip(whole, c)])
            ]
            groups = []
            for i, (_, segment, counts) in enumerate(sorted(own)):
                if not i or differ(counts, last):
                    groups.append([])
                groups[-1].append(segment)
                last = counts
            branch |= {(template, s): "|".join(sorted(g)) for g in groups for s in g}
        for segments, template in templates.items():
            if len(segments) > level:
                templates[segments] += (branch.get((template, segments[level]), "*"),)

    def share(template, above):
        for level in range(len(template) + 1):
            inside = [c for s, c in paths.items() if templates[s][:level] == template[:level] and len(templates[s]) >= level]
            above = (sum(c[2] for c in inside) + 5 * above) / (sum(c[1] for c in inside) + 5)
        return above

    return templates, share


@pytest.fixture(scope="module")
def urls():
    """Made up: hosts of all sizes, ids as last segments, odd forms, and repeated urls."""
    rng = random.Random(9)
    out = [None, "", "no url", "://", "http://", "http://A.example.ORG", "http://b.com?x=/de/", "x://y://z/de/", "http://q.net//de///7#/"]
    hosts = ["Example.org", "a.example.org", "other.org", "shop.com", "blog.shop.com", "big.net", "big.net", "big.net", "myexample.org", "com"]
    for _ in range(3000):
        lang = rng.choice(["de", "en", "es", "fr", "De"])
        tail = rng.choice(["", "/", f"/{rng.randint(1, 400)}", f"/{rng.randint(1, 400)}/{lang}", f"/{rng.randint(1, 9)}.html?q=1", "/7"])
        out.append(f"http://{rng.choice(hosts)}/{lang}{tail}")
    return out


def test_equals_plain_tree(spark, urls):
    per_host = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    for url in urls:
        host, path = parts(url)
        rule = rule_of(host, path)
        for of in (host, "/"):
            counts = per_host[of][tuple(s for s in path.split("/") if s)]
            counts[:] = [counts[0] + 1, counts[1] + (rule is not None), counts[2] + (rule is not None and not rule.allow)]
    trees = {host: tree(paths, 0.5) for host, paths in per_host.items()}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(5)
    pages = pages.withColumn("n", F.lit("own")).withColumn("segments", F.lit(1)).withColumn("found", F.lit(None))
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert sorted(found) == list(range(len(urls)))
    for page, url in enumerate(urls):
        host, path = parts(url)
        rule = rule_of(host, path)
        segments = tuple(s for s in path.split("/") if s)
        usual = trees["/"][1](trees["/"][0][segments], 0.5)
        template = trees[host][0][segments]
        share = trees[host][1](template, usual)
        got = found[page]
        assert (got.host, got.path, got.rule) == (host, path, rule and rule.host + rule.path)
        assert got.template == "/" + "/".join(template)
        assert math.isclose(got.rejected, share, rel_tol=1e-9)
        assert got.verdict == ("allow" if (rule.allow if rule else share <= 0.5) else "block")
    assert {"/de/*", "/*/*"} <= {r.template for r in found.values()}


def test_few_pages(spark):
    schema = "page_id long, url string"
    assert judge_urls(spark.createDataFrame([], schema), RULES).collect() == []
    alone = judge_urls(spark.createDataFrame([(1, None), (1, None), (2, "http://a/b/c")], schema), []).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in alone) == [
        (1, "", "", None, "allow"),
        (1, "", "", None, "allow"),
        (2, "a", "/b/c", None, "allow"),
    ]
