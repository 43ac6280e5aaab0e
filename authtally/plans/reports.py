"""Report jobs over the current window counts.

Each takes ``store``, a folder that ``current_window_counts`` wrote, and then
answers from it without reading any raw record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS
from authtally.operators import clock, reports, windows
from authtally.plans.common import auth_inputs
from authtally.session import apply_recommended_conf
from authtally.sources import tables

#: Most (tenant, day) windows a retained count table may hold and still be broadcast, and most bytes.
MAX_BROADCAST_COUNTS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def retained_counts(spark: SparkSession, base: str, store: str | None = None, dates: tuple[Column, Column] | None = None):
    """Current counts with 40-day retention of the final clock, plus the final clock itself.

    With ``store``, the folder that ``current_window_counts`` wrote, they are
    read from there instead of being counted anew, and only the window dates
    from ``dates[0]`` to ``dates[1]`` are read. The clock is then known to the day.
    """
    if store is not None:
        apply_recommended_conf(spark)
        stored = spark.read.parquet(store)
        # The record that set the clock is never late, so the newest window holds the clock's day.
        final = stored.agg(F.unix_millis(F.max("window_date").cast("timestamp"))).first()[0]
        newest = F.to_date(F.timestamp_millis(F.lit(final)))
        kept = stored.where(F.col("window_date") > F.date_sub(newest, windows.DEFAULT_RETENTION_MS // DAY_MS))
        if dates is not None:
            kept = kept.where(F.col("window_date").between(F.to_date(dates[0]), F.to_date(dates[1])))
        return kept.withColumn("window_ms", F.unix_millis("window_start")), final
    inp = auth_inputs(spark, base, need=["tenant_id"])
    final = inp.final_ms()
    counts = windows.window_counts(inp.accepted(["arrival", "tenant_id", "event_ms"]))
    return counts.where(windows.retained(F.lit(final))), final


def fetch_tenant_windows(
    spark: SparkSession,
    base: str,
    tenant: str = "Acme",
    start: str = "2025-03-01 00:00:00",
    end: str = "2025-04-30 23:59:59",
    store: str | None = None,
) -> DataFrame:
    """One tenant's current window counts with start in [start, end], oldest first."""
    counts, _ = retained_counts(spark, base, store, (F.lit(start), F.lit(end)))
    return reports.fetch_windows(counts, tenant, start, end).select("window_start", "event_count")


def trailing_days_all_tenants(
    spark: SparkSession, base: str, now: str = "2025-04-30 12:00:00", days: int = 7, zone: str = "UTC", store: str | None = None
) -> DataFrame:
    """Every tenant's current day counts from ``now`` - ``days`` x 24h to the end of today, labelled."""
    lower, upper = reports.trailing_bounds(F.to_timestamp(F.lit(now)), F.lit(days), zone)
    counts, _ = retained_counts(spark, base, store, (lower, upper))
    picked = counts.where((F.col("window_start") >= lower) & (F.col("window_start") <= upper))
    return picked.select("tenant_id", "window_start", reports.day_label(F.col("window_start"), zone).alias("label"), "event_count")


def rolling_day_totals(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per tenant, totals of the last 1, 7 and 30 UTC days of current counts up to the final clock's day."""
    counts, final = retained_counts(spark, base, store)
    day = final - final % DAY_MS if final is not None else 0
    age = (F.lit(day) - F.col("window_ms")) / F.lit(DAY_MS)
    recent = counts.where((F.col("window_ms") <= F.lit(day)) & (age < 30))
    def total(n: int):
        return F.coalesce(F.sum(F.when(age < n, F.col("event_count"))), F.lit(0)).cast("bigint")

    return recent.groupBy("tenant_id").agg(
        total(1).alias("total_1d"), total(7).alias("total_7d"), total(30).alias("total_30d")
    )


def tenant_day_report(spark: SparkSession, base: str, zone: str = "UTC", store: str | None = None) -> DataFrame:
    """Answer every report request: a tenant's day counts over the last N days, with total and JSON.

    The retained count table holds at most one row per tenant and day of
    retention; its rows and bytes are checked before it is broadcast to the requests.
    """
    counts, _ = retained_counts(spark, base, store)
    checked = clock.bounded(counts.select("tenant_id", "window_start", "event_count"), MAX_BROADCAST_COUNTS)
    # Names may be long; window and count take 16 bytes.
    size = checked.table.agg(F.sum(F.octet_length("tenant_id") + 16)).first()[0] if checked.broadcastable else None
    small = checked.broadcastable and (size or 0) <= MAX_BROADCAST_BYTES
    return reports.answer_requests(tables.report_requests(spark, base), checked.table, zone, broadcast=small)
