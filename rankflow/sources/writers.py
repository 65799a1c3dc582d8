"""Text and table outputs of the ranking jobs.

Text outputs are headerless folders of tab-separated lines, without quotes or
escapes, so ids stand there exactly as given. Writing into an existing folder
fails and leaves it unchanged. Doubles are written in Java's shortest round-trip
form, so a score read back is the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.session import list_dirs, path_exists

RANKS_SCHEMA = T.StructType([T.StructField("node", T.LongType()), T.StructField("score", T.DoubleType())])
TOP_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prev_score", T.DoubleType()),
        T.StructField("iteration", T.IntegerType()),
    ]
)


def _tsv(df: DataFrame, path: str) -> None:
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_ranks(ranks: DataFrame, path: str, ordered: bool = False) -> None:
    """Write ``node TAB score`` lines. With ``ordered=True`` the lines are in
    ascending node order across the part files (a distributed range sort)."""
    out = ranks.select("node", "score")
    _tsv(out.orderBy("node") if ordered else out, path)


def read_rank_folder(spark: SparkSession, path: str, schema: T.StructType | str = RANKS_SCHEMA) -> DataFrame:
    """Read a folder written by :func:`write_ranks` with typed columns."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = F.split("value", "\t")
    return spark.read.text(path).select(*[fields[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def write_top_k(top: DataFrame, path: str) -> None:
    """Write the top list as one file of ``position TAB node TAB score`` lines
    in position order. The list is k rows, so one writer task is bounded."""
    _tsv(top.select("position", "node", "score").coalesce(1).sortWithinPartitions("position"), path)


def read_top_file(spark: SparkSession, path: str, schema: T.StructType = TOP_SCHEMA) -> DataFrame:
    """Read a top-list folder back in line order (it holds one file)."""
    return read_rank_folder(spark, path, schema)


def export_edge_list(edges: DataFrame, path: str) -> None:
    """Write edges as ``src TAB dst`` text lines, the ranking job's input format."""
    edges.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def snapshot_state(state: DataFrame, root: str, iteration: int) -> DataFrame:
    """Save one iteration's state under ``root/iteration=<n>`` and read it back.

    Writing an iteration again replaces only that iteration's folder; the
    others stay. The returned rows come from storage, typed as saved state.
    """
    spark = state.sparkSession
    path = f"{root.rstrip('/')}/iteration={iteration}"
    state.select("node", "score", "prev_score").write.mode("overwrite").parquet(path)
    return read_snapshots(spark, root).where(F.col("iteration") == F.lit(iteration))


def read_snapshots(spark: SparkSession, root: str, id_type: str = "long") -> DataFrame:
    """All completely saved iterations under ``root`` with the iteration column.

    What a stopped run left of an unfinished iteration is passed over.
    """
    schema = T.StructType.fromDDL(f"node {id_type}").fields + STATE_SCHEMA.fields[1:]
    finished = [p for p in list_dirs(spark, root) if path_exists(spark, f"{p}/_SUCCESS")]
    if not finished:
        return spark.createDataFrame([], T.StructType(schema))
    return spark.read.schema(T.StructType(schema)).option("basePath", root).parquet(*finished)
