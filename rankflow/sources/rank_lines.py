"""Published score files: ``node TAB score`` lines back into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import to_finite_double, to_long

# Exactly two fields separated by one tab; anything else is not a score line.
_FIELDS = r"^([^\t]*)\t([^\t]*)\z"


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """Valid score lines as (line_id, node, score); other lines are left out.

    One trailing CR is removed first. The node must be a decimal 64-bit id and
    the score a finite decimal number (NaN and Infinity are rejected).
    """
    v = F.regexp_replace(F.col("value"), r"\r\z", "")
    node = to_long(F.regexp_extract(v, _FIELDS, 1))
    score = to_finite_double(F.regexp_extract(v, _FIELDS, 2))
    cols = [F.col("line_id")] if "line_id" in lines.columns else [F.lit(None).cast("bigint").alias("line_id")]
    keep = [c for c in ("file_name",) if c in lines.columns]
    return (
        lines.select(*cols, *keep, node.alias("node"), score.alias("score"), v.rlike(_FIELDS).alias("_ok"))
        .where(F.col("_ok") & F.col("node").isNotNull() & F.col("score").isNotNull())
        .drop("_ok")
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read a score folder written as ``node TAB score`` lines: (node, score)."""
    lines = spark.read.text(path).select(F.lit(None).cast("bigint").alias("line_id"), "value")
    return parse_rank_lines(lines).select("node", "score")
