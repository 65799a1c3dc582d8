"""Mixing text sources to target weights by weighted fair queueing.

Each source gets a target number of words in proportion to its weight. The
documents of a source queue in a fixed pseudo-random order, as often as the
source may be repeated. A queued copy finishes at the source's words up to
and including it, divided by the source's target. Copies are served in order
of their finish times until the total budget is used up.

Running totals are computed in buckets: totals per bucket are summed first, so
no task sees a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A source is passed through at most so many times.
MAX_REPEATS = 3
#: Documents in a bucket of the running totals, on average.
BUCKET_ROWS = 20_000


def word_count(text: str) -> str:
    """SQL: the number of words between ASCII white space; null counts as empty."""
    return f"coalesce(regexp_count({text}, '[^\\\\x20\\\\x09-\\\\x0D]+'), 0)"


def share_targets(sizes: dict, weights: dict, budget: float, repeats: float = MAX_REPEATS) -> dict:
    """Targets that sum to the budget in proportion to the weights, none above `repeats` x its size.

    What a full source cannot take goes to the others by their weights. A
    budget above `repeats` times all sizes fills every source.
    """
    targets = {name: 0.0 for name in sizes}
    free = {name for name, size in sizes.items() if size > 0 and weights[name] > 0}
    left = float(budget)
    while free:
        total = sum(weights[name] for name in free)
        full = {name for name in free if left * weights[name] / total > repeats * sizes[name]}
        if not full:
            targets |= {name: left * weights[name] / total for name in free}
            break
        for name in full:
            targets[name] = float(repeats * sizes[name])
            left -= targets[name]
        free -= full
    return targets


def _running(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of `value` up to and including each row of its group, in bucket and then in row order."""
    whole = rows.groupBy(*group, bucket).agg(F.sum(value).alias("_own"))
    upto = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, bucket)],
        F.coalesce(F.sum("_own").over(upto), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    on = [rows[c].eqNullSafe(before[f"_{c}"]) for c in (*group, bucket)]
    joined = rows.withColumn("_upto", F.sum(value).over(within)).join(before, on)
    return joined.withColumn(out, F.col("_upto") + F.col("_before")).drop(*before.columns, "_upto")


def mix_sources(docs: DataFrame, weights: dict | None = None, share: float = 1.0) -> DataFrame:
    """How much of each document the mix takes, and when.

    docs: doc_id, text, source; other columns are left aside. weights: by
    source name (None for a null source); by default the sources, by code
    point with null last, weigh 1, 2, 3 and again 1, 2, 3. share: the budget
    as a share of all words. The list of source names is read to the driver.

    All sources reach their targets at finish time 1, and the targets sum to
    the budget, so that is where the budget cuts the global order. The copy
    that the cut passes through counts with its words before the cut.

    Returns doc_id, source, size (words), source_size, target (the source's),
    taken (words, repeats counted), copies (that begin before the cut) and
    finish (finish time of the first copy; null if the source gets nothing).
    A document without words takes nothing; it has a copy if its place in the
    queue comes before the cut. Equal ids keep their own rows, an empty table
    gives no rows, and reruns give the same result.
    """
    sized = docs.select(
        "doc_id",
        "source",
        F.expr(word_count("text")).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), "doc_id").alias("_key"),
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("docs")).collect()
    sizes = {r.source: r.n for r in found}
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = weights or {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = share_targets(sizes, {n: weights.get(n, 0) for n in names}, share * sum(sizes.values()))
    buckets = max(1, sum(r.docs for r in found) // BUCKET_ROWS)
    known = docs.sparkSession.createDataFrame(
        [(n, int(sizes[n]), float(targets[n])) for n in names],
        "_source string, source_size long, target double",
    )
    queue = sized.join(known, sized["source"].eqNullSafe(known["_source"])).drop("_source")
    queue = queue.withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    queue = _running(queue, ["source"], "_bucket", ["_key", "doc_id", "size"], "size", "_sum")
    begins = [F.col("_sum") - F.col("size") + n * F.col("source_size") for n in range(MAX_REPEATS)]
    room = [F.floor(F.col("target") + 1e-6) - begin for begin in begins]
    taken = [F.greatest(F.lit(0), F.least(F.col("size"), x)) for x in room]
    return queue.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sum(taken[1:], taken[0]).cast("long").alias("taken"),
        sum([(x > 0).cast("int") for x in room[1:]], (room[0] > 0).cast("int")).alias("copies"),
        F.try_divide(F.col("_sum").cast("double"), F.nullif(F.col("target"), F.lit(0.0))).alias("finish"),
    )


def mixed_documents(docs: DataFrame, weights: dict | None = None, share: float = 1.0) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in the order of their finish times.

    Same parameters as `mix_sources`; doc_id must be unique. The copy at the
    cut stays whole. Columns and their order are those of `docs`.
    """
    plan = mix_sources(docs, weights, share).where("copies > 0")
    plan = plan.select(F.col("doc_id").alias("_id"), "copies", "finish", (F.col("source_size") / F.col("target")).alias("_turn"))
    copies = plan.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    times = copies.select("_id", (F.col("finish") + F.col("_pass") * F.col("_turn")).alias("_finish"))
    return docs.join(times, docs["doc_id"].eqNullSafe(times["_id"])).orderBy("_finish", "_id").select(*[docs[c] for c in docs.columns])
