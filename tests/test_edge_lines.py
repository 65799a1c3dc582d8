"""Edge-list line classification and parsing."""

import pytest

from rankflow.sources.edge_lines import classify_lines, drop_comments, edge_file_stats, parse_edges


def lines_df(spark, values):
    rows = [(i, "f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def parsed(spark, value, id_type="long"):
    row = classify_lines(lines_df(spark, [value]), id_type).collect()[0]
    return row.kind, row.src, row.dst


@pytest.mark.parametrize(
    "value, expected",
    [
        ("1 2", ("edge", 1, 2)),
        ("1\t2", ("edge", 1, 2)),
        ("1 2 ", ("edge", 1, 2)),
        ("1 2 9", ("edge", 1, 2)),
        ("-1 2", ("edge", -1, 2)),
        ("+3 4", ("edge", 3, 4)),
        ("1  2", ("edge", 1, 2)),
        (" 1 2", ("edge", 1, 2)),
        ("1\t\t2", ("edge", 1, 2)),
        ("1 2\r", ("edge", 1, 2)),
        ("007 7", ("edge", 7, 7)),
        ("9223372036854775807 -9223372036854775808", ("edge", 9223372036854775807, -9223372036854775808)),
        ("# note", ("comment", None, None)),
        ("#", ("comment", None, None)),
        ("", ("blank", None, None)),
        (" \t ", ("blank", None, None)),
        (" # note", ("malformed", None, None)),
        ("1", ("malformed", None, None)),
        ("1 ", ("malformed", None, None)),
        ("1,2", ("malformed", None, None)),
        ("a b", ("malformed", None, None)),
        ("1.0 2", ("malformed", None, None)),
        ("9223372036854775808 1", ("malformed", None, None)),
        ("1\u00a02", ("malformed", None, None)),
        ("\u0661 2", ("malformed", None, None)),
    ],
)
def test_numeric_ids(spark, value, expected):
    assert parsed(spark, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("007 7", ("edge", "007", "7")),
        ("a b", ("edge", "a", "b")),
        ("A a", ("edge", "A", "a")),
        ("x y z", ("edge", "x y", "z")),
        (" # x y", ("malformed", None, None)),
        ("1", ("malformed", None, None)),
        ("# x y", ("comment", None, None)),
    ],
)
def test_text_ids(spark, value, expected):
    assert parsed(spark, value, "string") == expected


def test_every_line_is_accounted_once(spark):
    values = ["# c", "1 2", "", "x", "3 3", " # y", "4\t5 6"]
    stats = edge_file_stats(lines_df(spark, values)).collect()[0]
    assert stats.line_count == 7
    assert (stats.comment_lines, stats.blank_lines, stats.edge_lines, stats.malformed_lines) == (1, 1, 3, 2)
    assert stats.self_loops == 1
    assert [(r.src, r.dst) for r in parse_edges(lines_df(spark, values)).orderBy("line_id").collect()] == [
        (1, 2),
        (3, 3),
        (4, 5),
    ]


def test_drop_comments_tests_only_the_first_character(spark):
    values = ["# c", " # kept", "", "1 2"]
    kept = [r.value for r in drop_comments(lines_df(spark, values)).orderBy("line_id").collect()]
    assert kept == [" # kept", "", "1 2"]


def test_text_files_get_line_numbers_across_splits(spark, tmp_path):
    from rankflow.sources.edge_lines import read_lines

    # Made-up edge files; small splits force several splits per file.
    expected = {}
    for name, count in (("a.txt", 300), ("b.txt", 7)):
        lines = [f"{i} {i + 1}" if i % 5 else f"# comment {i}" for i in range(1, count + 1)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected[name] = lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.line_id for r in rows}) == len(rows) == 307
    for r in rows:
        name = r.file_name.rsplit("/", 1)[1]
        assert expected[name][r.line_no - 1] == r.value
