"""Publishing operators over score tables (node, score).

Top lists use ``orderBy(...).limit(k)``, which Spark plans as a distributed
top-k (``TakeOrderedAndProject``): every task keeps its k best rows, so only
k rows per task move. Positions are numbered after the limit, over k rows.
Global positions over all nodes use a range-partitioned sort and per-partition
offsets, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.session import fresh_dir


def _best_first(score: str = "score", *ties: str) -> list[Column]:
    return [F.desc(score), *[F.asc(t) for t in (ties or ("node",))]]


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """Scores ordered by node id, then score (a distributed range sort)."""
    return ranks.orderBy(F.asc("node"), F.asc("score"))


def top_k(ranks: DataFrame, k: int = 10, pad: bool = False, ties: tuple[str, ...] = ("node",)) -> DataFrame:
    """The k best positive scores, ties to the smaller id: (position, node, score).

    With ``pad=True`` a non-empty list is completed to k rows of node 0 and
    score 0.0, the fixed-length published form; an empty input stays empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _best_first("score", *ties)
    best = ranks.where(F.col("score") > 0).orderBy(*order).limit(k)
    top = best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "node", "score"
    )
    if not pad:
        return top
    slots = ranks.sparkSession.range(1, k + 1).withColumnRenamed("id", "position")
    # Only the k-row top list and k slots are involved, so a window over all
    # k rows is bounded; it drops the padding when no real row exists.
    filled = slots.join(top, "position", "left").select(
        "position",
        F.coalesce(F.col("node"), F.lit(0).cast(top.schema["node"].dataType)).alias("node"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        F.max(F.col("node").isNotNull().cast("int")).over(Window.partitionBy()).alias("_real"),
    )
    return filled.where(F.col("_real") == 1).select("position", "node", "score")


def rank_positions(ranks: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every node with its place, best first, ties to the smaller id:
    (node, score, position).

    A range partitioning by (score desc, node) puts each position range in
    one partition; a row's position is its index within the sorted partition
    plus the row count of all earlier partitions. The per-partition counts are
    one small row per partition.
    """
    spark = ranks.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _best_first("score", "node")
    sorted_ = (
        ranks.select("node", "score")
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rid"), 33))
    )
    # Both uses below must see the same partitions, which a second range sort need not give.
    path = fresh_dir(spark, "rank-order")
    sorted_.write.parquet(path)
    sorted_ = spark.read.schema(sorted_.schema).parquet(path)
    counts = sorted_.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return sorted_.join(F.broadcast(offsets), "_part").select(
        "node",
        "score",
        (F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_rid") - F.col("_first")) + 1).cast("long").alias("position"),
    )


def probability_ranks(ranks: DataFrame, node_count: int | None = None) -> DataFrame:
    """Scores as shares of the node count: (node, probability).

    The count is one number (counted here when not given) applied as a literal.
    """
    n = ranks.count() if node_count is None else node_count
    return ranks.select("node", (F.col("score") / F.lit(float(n))).alias("probability"))


def score_summary(ranks: DataFrame) -> DataFrame:
    """One row: node_count, total_score, min_score, max_score, mean_score."""
    return ranks.agg(
        F.count(F.lit(1)).alias("node_count"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("total_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    ).select(
        "node_count",
        "total_score",
        "min_score",
        "max_score",
        F.try_divide(F.col("total_score"), F.col("node_count")).alias("mean_score"),
    )


def score_quantiles(ranks: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error 1/accuracy):
    one row per q with a score present in the data."""
    got = ranks.agg(F.percentile_approx("score", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("score"))
    return got.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.score").alias("score")
    )


def top_per_group(scored: DataFrame, group: str, k: int = 3) -> DataFrame:
    """The k best nodes of every group: (group, position, node, score).

    ``row_number() <= k`` is planned with a partial per-task group limit
    before the shuffle, so a group holding a third of all rows sends at most k
    rows per map task.
    """
    w = Window.partitionBy(group).orderBy(*_best_first("score", "node"))
    return (
        scored.select(group, "node", "score", F.row_number().over(w).cast("long").alias("position"))
        .where(F.col("position") <= k)
        .select(group, "position", "node", "score")
    )


def compare_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per node of either table: (node, old_score, new_score, change)."""
    o = old.select("node", F.col("score").alias("old_score"))
    n = new.select("node", F.col("score").alias("new_score"))
    return o.join(n, "node", "full").select(
        "node", "old_score", "new_score", (F.col("new_score") - F.col("old_score")).alias("change")
    )
