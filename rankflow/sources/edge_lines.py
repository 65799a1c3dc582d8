"""Edge-list text: classify lines, parse edges, quarantine malformed lines.

A line is a *comment* if its first character is ``#`` and *blank* if it is
empty or all white space; neither yields an edge. Any other line is trimmed
and split on runs of white space. With numeric ids it is an *edge* when its
first two tokens are decimal 64-bit integers (``007`` is node 7, a third
token is ignored); with text ids it is an edge when it has two tokens and the
first does not start with ``#``. Everything else is *malformed* and goes to a
quarantine with its file and line number.

Input is a lines DataFrame with at least ``value``; ``line_id``,
``file_name`` and ``line_no`` are carried through when present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions.text import is_blank, to_long, tokens
from rankflow.session import fresh_dir

COMMENT, BLANK, EDGE, MALFORMED = "comment", "blank", "edge", "malformed"

_LOCATION = ("line_id", "file_name", "line_no")


def _location(lines: DataFrame) -> list[Column]:
    types = {"line_id": "bigint", "file_name": "string", "line_no": "bigint"}
    return [
        (F.col(c) if c in lines.columns else F.lit(None)).cast(types[c]).alias(c)
        for c in _LOCATION
    ]


def classify_lines(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Label every line with its kind, its parsed ends and a reject reason.

    Columns: line_id, file_name, line_no, value, kind, src, dst, reason.
    ``id_type`` is ``"long"`` (ids compared as numbers) or ``"string"``
    (ids compared exactly as written).
    """
    if id_type not in ("long", "string"):
        raise ValueError(f"id_type must be 'long' or 'string', not {id_type!r}")
    # Split once per line, then test the projected token array.
    parsed = lines.select(
        *_location(lines), F.col("value"), tokens(F.coalesce(F.col("value"), F.lit(""))).alias("_toks")
    )
    toks = F.col("_toks")
    first, second = F.get(toks, 0), F.get(toks, 1)
    two = F.size(toks) >= 2
    if id_type == "long":
        src, dst = to_long(first), to_long(second)
        reason = (
            F.when(~two, F.lit("fewer than two tokens"))
            .when(first.startswith("#"), F.lit("comment mark after white space"))
            .when(src.isNull(), F.lit("source is not a 64-bit decimal id"))
            .when(dst.isNull(), F.lit("target is not a 64-bit decimal id"))
        )
    else:
        src, dst = first, second
        reason = (
            F.when(~two, F.lit("fewer than two tokens"))
            .when(first.startswith("#"), F.lit("comment mark after white space"))
        )
    v = F.coalesce(F.col("value"), F.lit(""))
    kind = (
        F.when(v.startswith("#"), F.lit(COMMENT))
        .when(is_blank(v), F.lit(BLANK))
        .when(reason.isNull(), F.lit(EDGE))
        .otherwise(F.lit(MALFORMED))
    )
    return parsed.select(
        *_LOCATION,
        "value",
        kind.alias("kind"),
        F.when(kind == EDGE, src).alias("src"),
        F.when(kind == EDGE, dst).alias("dst"),
        F.when(kind == MALFORMED, reason).alias("reason"),
    )


def drop_comments(lines: DataFrame) -> DataFrame:
    """Lines whose very first character is not ``#``, unchanged."""
    return lines.where(~F.coalesce(F.col("value").startswith("#"), F.lit(False)))


def parse_edges(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per edge line: line_id, src, dst."""
    return (
        classify_lines(lines, id_type)
        .where(F.col("kind") == EDGE)
        .select("line_id", "src", "dst")
    )


def edge_line_rejects(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Malformed lines with their location: line_id, file_name, line_no, value, reason."""
    return (
        classify_lines(lines, id_type)
        .where(F.col("kind") == MALFORMED)
        .select(*_LOCATION, "value", "reason")
    )


def edge_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: line count, lines of each kind, and self-loop edge lines."""
    c = classify_lines(lines)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    kind = F.col("kind")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        n(kind == COMMENT).alias("comment_lines"),
        n(kind == BLANK).alias("blank_lines"),
        n(kind == EDGE).alias("edge_lines"),
        n(kind == MALFORMED).alias("malformed_lines"),
        n((kind == EDGE) & (F.col("src") == F.col("dst"))).alias("self_loops"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` (folders, globs, compressed files) as lines.

    Columns: line_id (unique, not ordered), file_name, line_no (from 1 within
    its file), value.

    Line numbers need no pass over whole files in one task: each line gets an
    id that grows within its input split, and a table with one row per split
    (its line count) gives the split's offset within its file by a running
    sum. Every line then adds its split's offset to its position in the split.

    That table is written to the scratch folder first. Its size is then known
    when the join is planned, so it is broadcast while it fits the threshold,
    and the text stays where it was read.
    """
    raw = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        "value",
    )
    splits = raw.groupBy("file_name", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    written = fresh_dir(spark, "line-offsets")
    offsets.write.parquet(written)
    offsets = spark.read.schema(offsets.schema).parquet(written)
    return raw.join(offsets, ["file_name", "_start"]).select(
        "line_id",
        "file_name",
        (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def read_edge_list(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Scan edge-list text files into typed edges (line_id, src, dst)."""
    return parse_edges(read_lines(spark, path), id_type)
