"""Score lines, host keys and address normal forms."""

import pytest
from pyspark.sql import functions as F

from rankflow.functions.urls import host_key, url_normal_form
from rankflow.sources.rank_lines import parse_rank_lines


@pytest.mark.parametrize(
    "value, expected",
    [
        ("1\t22.5", (1, 22.5)),
        ("1\t22.5\r", (1, 22.5)),
        ("-4\t2.", (-4, 2.0)),
        ("5\t.5", (5, 0.5)),
        ("6\t1.2E-5", (6, 1.2e-5)),
        ("7\t+3", (7, 3.0)),
        ("8\t0.10000000000000002", (8, 0.10000000000000002)),
        ("1\tNaN", None),
        ("1\tInfinity", None),
        ("1\t1e999", None),
        ("1", None),
        ("", None),
        ("1\t2\t3", None),
        ("1 2.0", None),
        ("1\t2.0\r\r", None),
        ("x\t1.0", None),
        ("1\t1.5d", None),
        ("99999999999999999999\t1.0", None),
    ],
)
def test_score_lines(spark, value, expected):
    df = spark.createDataFrame([(1, value)], "line_id long, value string")
    rows = parse_rank_lines(df).collect()
    assert ([(r.node, r.score) for r in rows] or [None]) == [expected]


@pytest.mark.parametrize(
    "host, key",
    [
        ("www.Example.COM", "example.com"),
        ("  example.com\t", "example.com"),
        ("WWW.WWW.a.b", "www.a.b"),
        ("", None),
        ("   ", None),
        (None, None),
        ("www.", None),
    ],
)
def test_host_key(spark, host, key):
    df = spark.createDataFrame([(host,)], "host string")
    assert df.select(host_key(F.col("host")).alias("k")).first().k == key


# The host names and addresses below are made up for the test.
@pytest.mark.parametrize(
    "url, form",
    [
        ("http://Example.com/Path/", "https://example.com/Path"),
        ("HTTPS://EXAMPLE.com", "https://example.com"),
        ("  https://a.b/caf%C3%A9  ", "https://a.b/caf%C3%A9"),
        ("https://a.b/?Q=1", "https://a.b/?Q=1"),
        ("ftp://A.b/x", "ftp://a.b/x"),
        ("no-scheme/", "no-scheme"),
    ],
)
def test_url_normal_form(spark, url, form):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(url_normal_form(F.col("url")).alias("u")).first().u == form
