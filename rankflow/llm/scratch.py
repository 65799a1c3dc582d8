"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankflow.session import fresh_dir


def staged(table: DataFrame, label: str) -> DataFrame:
    """Write a table to the scratch folder and read it back.

    Later steps read the files, so nothing before them is computed again, also
    not after the loss of an executor. The folder is left for the session's
    own clean-up, since results may still be read from it.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
