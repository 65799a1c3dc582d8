"""Pages that are linked from mostly the same pages.

Pages with exactly the same linkers form a class, and only classes are compared.
Two classes of which at least half of the joint linkers are shared must share one
of their rarest linkers, so classes meet under those. Linkers of very many classes
would bring unlike classes together: they count only two at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.plans.steps import Steps

#: Linkers of more classes than this do not bring two classes together alone.
COMMON_LINKER = 128


def _first(table: DataFrame, key: str, order: list, most: int) -> DataFrame:
    """The first rows of each key."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return table.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def _comparable(classes: DataFrame) -> DataFrame:
    """The classes that have another one of at least half and at most twice their size."""
    by_size = Window.orderBy("n")
    sizes = classes.groupBy("n").agg(F.count(F.lit(1)).alias("_same"))
    near = (F.col("_same") > 1) | (F.lag("n").over(by_size) * 2 >= F.col("n")) | (F.lead("n").over(by_size) <= F.col("n") * 2)
    return classes.join(sizes.select("n", near.alias("_near")).where("_near"), "n", "left_semi")


def _meetings(sets: DataFrame, common: int) -> DataFrame:
    """Pairs of classes (a < b) of two linkers and more that may share half of them.

    sets: class, n, linker, f (the classes of the linker). In the order of f, the
    first linker that two such classes share lies in the first half of both, and
    so does the second, or right behind it.
    """
    place = F.row_number().over(Window.partitionBy("class").orderBy("f", "linker"))
    early = sets.where("n > 1").withColumn("place", place).where("place <= floor(n / 2) + 2")
    rare = early.where((F.col("f") <= common) & F.expr("place <= floor(n / 2) + 1"))
    rare = rare.select("class", "n", "linker", F.lit(None).cast("long").alias("next"), F.lit(1).alias("met"), "place")
    wide = early.where(F.col("f") > common).select("class", "n", "linker", "place")
    later = wide.select("class", F.col("linker").alias("next"), F.col("place").alias("_next"))
    two = wide.join(later, "class").where("place < _next")
    keys = rare.unionByName(two.select("class", "n", "linker", "next", F.lit(2).alias("met"), F.col("_next").alias("place")))
    a, b = keys.alias("a"), keys.alias("b")
    same = (F.col("a.linker") == F.col("b.linker")) & F.col("a.next").eqNullSafe(F.col("b.next"))
    most = F.col("a.met") + F.least(F.expr("a.n - a.place"), F.expr("b.n - b.place"))
    met = a.join(b, same & (F.col("a.class") < F.col("b.class"))).where(3 * most >= F.col("a.n") + F.col("b.n"))
    return met.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("class", "n")]).distinct()


def related_pages(edges: DataFrame, k: int = 10, common: int = COMMON_LINKER) -> DataFrame:
    """Up to `k` pages for each page that share at least half of their joint linkers.

    edges: src and dst; repeated edges and self-loops add nothing. Returns node,
    position (from 1), related, shared_linkers and similarity (shared linkers
    divided by those that either has), by falling similarity, then falling
    shared_linkers, then related id. Pages without related ones have no row.

    Classes are told apart by 128 bits of hashes of their linkers. `common`
    changes the work, not the result.
    """
    steps = Steps(edges.sparkSession, "related-pages")
    links, _ = steps.write(edges.where("src <> dst").select(F.col("src").alias("linker"), F.col("dst").alias("node")).distinct(), 0)
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "linker")).alias(f"h{seed}") for seed in (1, 2)]
    pages, _ = steps.write(links.groupBy("node").agg(F.count(F.lit(1)).alias("n"), *hashes), 1)

    key = F.struct("n", "h1", "h2")
    firsts = _first(pages.select(key.alias("key"), "node"), "key", ["node"], k + 1)
    firsts = firsts.groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("firsts"))
    classes, _ = steps.write(firsts.select("key.*", F.col("firsts")[0].alias("class"), "firsts"), 2)

    sets = links.join(_comparable(classes).select(F.col("class").alias("node"), "n"), "node").withColumnRenamed("node", "class")
    spread = sets.groupBy("linker").agg(F.count(F.lit(1)).alias("f"))
    sets, _ = steps.write(sets.join(spread, "linker"), 3)

    a, b = (sets.select("linker", F.col("class").alias(f"class_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    met = _meetings(sets, common)
    shared = met.join(a.drop("n_a"), "class_a").join(b.drop("n_b"), ["class_b", "linker"])
    shared = shared.groupBy("class_a", "n_a", "class_b", "n_b").agg(F.count(F.lit(1)).alias("shared"))
    # One linker is half of two: such classes are related without further look.
    single = a.where("n_a = 1").join(b.where("n_b = 2"), "linker").drop("linker").withColumn("shared", F.lit(1).cast("long"))
    pairs = shared.where("3 * shared >= n_a + n_b").unionByName(single)
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    ways = F.explode(F.array(*[F.struct(F.col(f"class_{x}").alias("class"), F.col(f"class_{y}").alias("other")) for x, y in ("ab", "ba")]))
    others = pairs.select(ways.alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")

    best = [F.desc("similarity"), F.desc("shared")]
    others = _first(others, "class", [*best, "other"], k + 1).join(classes.select(F.col("class").alias("other"), "firsts"), "other")
    own = classes.select("class", F.col("n").alias("shared"), F.lit(1.0).alias("similarity"), "firsts")
    near = own.unionByName(others.drop("other")).withColumn("related", F.explode("firsts")).drop("firsts")
    near = _first(near, "class", [*best, "related"], k + 1)
    entry = F.struct((-F.col("similarity")).alias("far"), (-F.col("shared")).alias("apart"), "related")
    lists = near.groupBy("class").agg(F.sort_array(F.collect_list(entry)).alias("near"))

    of_page = pages.join(classes.select("n", "h1", "h2", "class"), ["n", "h1", "h2"]).join(lists, "class")
    rest = F.slice(F.filter("near", lambda x: x["related"] != F.col("node")), 1, k)
    return of_page.select("node", F.posexplode(rest).alias("place", "entry")).select(
        "node",
        (F.col("place") + 1).cast("long").alias("position"),
        "entry.related",
        (-F.col("entry.apart")).alias("shared_linkers"),
        (-F.col("entry.far")).alias("similarity"),
    )
