"""Tables that a loop writes at each step, so that the next one starts from storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rankflow.session import fresh_dir, remove_own_dir


class Steps:
    """Numbered tables in a new scratch folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_dir(spark, label)

    def path(self, step: int) -> str:
        return f"{self.root}/step={step}"

    def write(self, table: DataFrame, step: int, *metrics: Column) -> tuple[DataFrame, dict]:
        """Write a table and read it back, with metrics observed on the way."""
        seen = Observation()
        observed = table.observe(seen, *metrics) if metrics else table
        observed.write.parquet(self.path(step))
        return self.spark.read.schema(table.schema).parquet(self.path(step)), seen.get if metrics else {}

    def drop(self, step: int) -> None:
        """Delete the table of a step that nothing reads any more."""
        remove_own_dir(self.spark, self.path(step))
