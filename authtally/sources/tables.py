"""Readers for the Parquet tables the jobs consume.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Readers return
lazy DataFrames, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base``."""
    return spark.read.parquet(table_path(base, name))


#: Session setting that deals records out to all cores before they are decoded.
SPREAD_SCANS = "spark.authtally.spreadScans"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan out to all cores where the session asks for it.

    This shuffles raw values, so it is off unless :data:`SPREAD_SCANS` is
    ``true``. It helps only small tables stored as a single row group, which
    one task would otherwise decode alone.
    """
    spark = df.sparkSession
    if spark.conf.get(SPREAD_SCANS, "false").lower() != "true":
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def auth_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of both auth topics: arrival, topic, partition, offset, timestamp, key, value."""
    return spread(read_table(spark, base, "auth_records"))


def user_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of the user changelog topic (key = user id, null value = delete)."""
    return spread(read_table(spark, base, "user_records"))


def schema_versions(spark: SparkSession, base: str) -> DataFrame:
    """Schema registry export: subject, version, schema_id, schema_type, schema, registered_at."""
    return read_table(spark, base, "schema_versions")


def ingest_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ingest_requests")


def report_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_requests")


def user_audits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_audits")


def saved_positions(spark: SparkSession, base: str) -> DataFrame:
    """Positions that the live job saved: save_id, saved_at, topic, partition, offset."""
    return read_table(spark, base, "saved_positions")
