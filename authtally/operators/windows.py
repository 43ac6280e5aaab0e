"""Windowed counts per tenant: current, final, retained and running counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS
from authtally.operators.clock import DEFAULT_GRACE_MS

DEFAULT_RETENTION_MS = 40 * DAY_MS

COUNT_COLUMNS = ["tenant_id", "window_start", "window_end", "event_count"]


def window_counts(windowed: DataFrame, key: str = "tenant_id") -> DataFrame:
    """Count rows per (key, window); keys are taken exactly as they are.

    The aggregate is partial on the map side, so a hot tenant costs one
    pre-aggregated row per task and window, not a skewed shuffle.
    """
    return windowed.groupBy(key, "window_ms", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def closed_by(final_ms: Column, size_ms: int = DAY_MS, grace_ms: int = DEFAULT_GRACE_MS) -> Column:
    """True for windows whose end plus grace is at or before ``final_ms``."""
    return F.col("window_ms") + F.lit(size_ms + grace_ms) <= final_ms


def retained(final_ms: Column, retention_ms: int = DEFAULT_RETENTION_MS) -> Column:
    """True for windows starting after ``final_ms`` minus the retention."""
    return F.col("window_ms") > final_ms - F.lit(retention_ms)


def running_counts(accepted: DataFrame, key: str = "tenant_id", rows_per_block: int | None = None) -> DataFrame:
    """Each accepted record with its window's count so far, in arrival order.

    A hot (key, window) can hold a large share of all rows, so the running
    count is blocked by arrival: counts per (key, window, block) give each
    block its starting offset, and a window function numbers rows inside a
    block. Both sides meet on (key, window, block), which also partitions
    the window function, so the records shuffle once.
    """
    from authtally.operators.clock import ROWS_PER_BLOCK, arrival_blocks

    block, _ = arrival_blocks(accepted, rows_per_block or ROWS_PER_BLOCK)
    parts = [key, "window_ms", "_block"]
    blocked = accepted.withColumn("_block", block)
    sizes = blocked.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key, "window_ms").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    w = Window.partitionBy(*parts).orderBy("arrival").rangeBetween(Window.unboundedPreceding, 0)
    numbered = blocked.withColumn("_k", F.count(F.lit(1)).over(w))
    out = numbered.join(offsets, parts, "inner")
    return out.withColumn("event_count", F.col("_base") + F.col("_k")).drop("_block", "_base", "_k")


def materialize_counts(counts: DataFrame, path: str) -> str:
    """Write window counts partitioned by window date (UTC), replacing only the dates written.

    Counts only grow, so rewriting a date with the counts of the same or
    more input never loses a window; replaying the same input rewrites the
    same rows.
    """
    from authtally.operators.sinks import write_table

    dated = counts.withColumn("window_date", F.to_date("window_start"))
    # One task per date, so a date is one file however many tasks counted.
    return write_table(dated.repartition("window_date"), path, partition_by=["window_date"], replace_partitions=True)
