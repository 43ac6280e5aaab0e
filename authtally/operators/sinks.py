"""Sinks: tables and topic-like outputs written as Parquet folders.

Writes never replace data they did not produce: a plain table write fails if
its folder already exists. Two writes are idempotent by design:

* the window store replaces only the window dates it writes (counts only
  grow, so a replay rewrites the same rows);
* a streaming micro-batch writes its own folder ``batch_id=<n>`` once; a
  replay of a committed batch finds the commit marker and writes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace_partitions: bool = False) -> str:
    """Write ``df`` as Parquet at ``path``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); otherwise the folder must not
    exist yet.
    """
    writer = df.write
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` with the columns of ``written``, also where no row was written."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def write_records(df: DataFrame, path: str, output_col: str) -> str:
    """Write records (key, value, timestamp and ids) to one folder per output name."""
    return write_table(df, path, partition_by=[output_col])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch's rows to ``<table>/batch_id=<n>`` exactly once.

    A committed batch folder is left as it is, so replaying the batch after a
    restart changes nothing. A folder left by an attempt that failed before
    its commit holds only this batch's own uncommitted files and is replaced.
    Returns whether anything was written.
    """
    folder = os.path.join(table, f"batch_id={batch_id}")
    if _exists(df.sparkSession, os.path.join(folder, COMMIT_MARKER)):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return True
