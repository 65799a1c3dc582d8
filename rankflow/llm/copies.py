"""Exact duplicates by recipes of content-defined chunks.

Every text, without its white space, is cut where its content says so: behind
the first character of a rare set after a least length. Equal passages thus
give equal chunks. Each chunk's bytes move once, to prove that its hash stands
for one content. Texts are then equal if their ordered lists of chunk
identifiers are, and only these short lists are grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.scratch import staged

#: A chunk has at least so many characters, and at most so many more.
LEAST, MORE = 1500, 4000
#: A chunk ends behind the first of these characters after its least length.
CUT_BEHIND = "kqvxzKQVXZ0-9"
WHITE = [" ", "\t", "\n", "\x0b", "\f", "\r"]


def squeezed(text: str) -> F.Column:
    """The text without ASCII white space; null is empty."""
    out = F.coalesce(F.col(text), F.lit(""))
    for char in WHITE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def _chunks(text: F.Column) -> F.Column:
    pattern = f"(?s).{{{LEAST}}}.{{0,{MORE}}}?[{CUT_BEHIND}]|.{{1,{LEAST + MORE}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents whose texts are equal but for ASCII white space.

    docs: doc_id and text; other columns are left aside. Of each group the
    row with the most characters in its original text stays, then the one
    with the smallest doc_id (null last).

    Returns one row per document: doc_id, keep_id, group_size, kept and
    text_sha256 (of the text without white space). Null texts count as empty,
    and empty texts are equal. Of rows that also share the doc_id that stays,
    all are marked kept. An empty table gives no rows.
    """
    text = docs.select("doc_id", F.length("text").alias("length"), squeezed("text").alias("text"))
    cut = text.select("*", _chunks(F.col("text")).alias("chunks"))
    chunk = cut.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk")
    contents = chunk.groupBy("id", "chunk").agg(F.count(F.lit(1)).alias("n"))
    shared = contents.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A 64-bit hash has two contents about once in 4 billion chunks squared
    # over 2**65: none for most corpora, some hundred at 100 TB.
    twofold = F.array(*[F.lit(r.id) for r in shared.collect()]).cast("array<bigint>")
    digests = F.transform(
        F.filter("chunks", lambda c: F.array_contains(twofold, F.xxhash64(c))), lambda c: F.sha2(c, 256)
    )
    recipes = staged(
        cut.select(
            "doc_id",
            "length",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"),
            F.array_join(digests, "").alias("digests"),
        ),
        "recipes",
    )
    best = F.min(F.struct(-F.coalesce("length", F.lit(0)), F.isnull("doc_id"), "doc_id"))["doc_id"]
    groups = recipes.groupBy(F.col("ids").alias("_ids"), F.col("digests").alias("_digests")).agg(
        best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    same = (recipes["ids"] == groups["_ids"]) & (recipes["digests"] == groups["_digests"])
    return recipes.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
