"""Scratch locations and file-system access through Spark's Hadoop client.

Every folder the library creates on its own lives under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster must be
shared storage that every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, where run-specific folders go."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no scratch location: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def publish(spark: SparkSession, write: Callable[[str], None], path: str) -> None:
    """Write a folder under a name of its own beside ``path``, then rename it.

    So ``path`` only exists complete, also if the write is stopped. What a
    stopped write leaves there is never read.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"output folder exists: {path}")
    unfinished = f"{path.rstrip('/')}-unfinished-{uuid.uuid4().hex[:16]}"
    write(unfinished)
    fs, source = _fs_path(spark, unfinished)
    if not fs.rename(source, _fs_path(spark, path)[1]):
        raise OSError(f"cannot rename {unfinished} to {path}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly inside a folder, sorted by name (hidden files skipped)."""
    fs, jpath = _fs_path(spark, path)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(status.getPath().toString())
    return sorted(names)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders directly inside a folder, sorted by name; empty if it is missing."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())
