"""Structured Streaming ingestion of edge-list files.

Lines arrive as a stream of line rows (each file whole). Every micro-batch
is classified with the batch parser and written to ``edges/`` and
``rejects/`` under one folder per batch; a replayed batch overwrites only its
own folder, and the checkpoint makes a restart continue after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.sources.edge_lines import EDGE, MALFORMED, classify_lines
from rankflow.streaming.link_feed import StreamOutput, _batch_path, _run


def ingest_edge_files(stream: DataFrame, root: str, id_type: str = "long", available_now: bool = True):
    checkpoint = f"{root}/_checkpoint/edge-files"

    def write(batch: DataFrame, batch_id: int) -> None:
        kinds = classify_lines(batch, id_type).persist()
        kinds.where(F.col("kind") == EDGE).select("line_id", "src", "dst").write.mode("overwrite").parquet(
            _batch_path(root, "edges", batch_id)
        )
        kinds.where(F.col("kind") == MALFORMED).select(
            "line_id", "file_name", "line_no", "value", "reason"
        ).write.mode("overwrite").parquet(_batch_path(root, "rejects", batch_id))
        kinds.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = _run(writer, available_now)
    return StreamOutput(root, checkpoint), query


def edge_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", f"{root}/edges").parquet(f"{root}/edges").drop("batch_id")


def reject_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", f"{root}/rejects").parquet(f"{root}/rejects").drop("batch_id")
