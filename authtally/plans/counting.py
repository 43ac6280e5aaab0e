"""Counting jobs: per-tenant day windows with a grace period on one stream clock.

All jobs take ``(spark, base)`` where ``base`` is the folder holding the
tables, and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS, HOUR_MS
from authtally.functions.wire import be_bytes, utf8_bytes
from authtally.operators import clock, windows
from authtally.operators.sinks import read_back
from authtally.plans.common import auth_inputs
from authtally.session import job_dir

COUNT_COLS = ["tenant_id", "window_start", "window_end", "event_count"]


def _current_counts(inp) -> DataFrame:
    return windows.window_counts(inp.accepted(["arrival", "tenant_id", "event_ms"]))


def live_auth_counts(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """The live topology: final per-tenant day counts, with every output the pipeline keeps.

    Runs the checkpointed streaming topology over all input available now:
    one read of both topics feeds the quarantine (with reasons), the routed
    internal and hds outputs, the exact day counts with 5 minutes of grace on
    one shared clock (current counts, late records, finals emitted once), the
    result-topic layout of final counts and a logged summary per batch.
    Calling it again with the same ``out_path`` resumes from the checkpoint
    and leaves earlier results as they are. Returns the final counts;
    :func:`final_day_counts` computes the same table as one batch plan.
    """
    from authtally.streaming.jobs import stream_final_counts

    return stream_final_counts(spark, base, out_path=out_path or job_dir(spark, "live_auth_counts"))


def final_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final per-tenant day counts as one batch plan: windows the clock closed by the end of input.

    Decode and merge both topics, drop late records, count per (tenant as
    sent, UTC day) and keep the windows whose end plus 5 minutes the final
    clock has reached.
    """
    inp = auth_inputs(spark, base, need=["tenant_id"])
    final = inp.final_ms()
    counts = _current_counts(inp)
    return counts.where(windows.closed_by(F.lit(final))).select(*COUNT_COLS)


def tenant_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid records per (tenant as sent, UTC day), late ones included."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    events = clock.with_window(inp.valid(["tenant_id", "event_ms"]))
    return windows.window_counts(events).select(*COUNT_COLS)


def current_window_counts(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """The window store as a table: current count of every (tenant, day), open days included.

    The table is written partitioned by window date, replacing only the
    dates present, so replaying the same input leaves it unchanged; readers
    filtering on a date range prune whole partitions. No retention is applied.
    """
    inp = auth_inputs(spark, base, need=["tenant_id"])
    out = out_path or job_dir(spark, "current_window_counts")
    counts = _current_counts(inp).select(*COUNT_COLS)
    windows.materialize_counts(counts, out)
    return read_back(counts, out).select(*COUNT_COLS)


def retain_windows(spark: SparkSession, base: str) -> DataFrame:
    """Current counts of windows starting within 40 days before the final clock."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    final = inp.final_ms()
    counts = _current_counts(inp)
    return counts.where(windows.retained(F.lit(final))).select("tenant_id", "window_start", "event_count")


def open_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows counted but not yet closed by the final clock."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    final = inp.final_ms()
    counts = _current_counts(inp)
    return counts.where(~windows.closed_by(F.lit(final))).select("tenant_id", "window_start", "event_count")


def final_count_metrics(spark: SparkSession, base: str) -> DataFrame:
    """How many windows closed and how many records they hold."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    final = inp.final_ms()
    counts = _current_counts(inp).where(windows.closed_by(F.lit(final)))
    return counts.agg(
        F.count(F.lit(1)).alias("windows"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("total"),
    )


def encode_final_counts(spark: SparkSession, base: str) -> DataFrame:
    """Final counts in the result topic's layout: key = tenant bytes + 8-byte start, value = 8-byte count."""
    final = final_day_counts(spark, base)
    return final.select(
        "tenant_id",
        "window_start",
        F.concat(utf8_bytes(F.col("tenant_id")), be_bytes(F.unix_millis("window_start"), 8)).alias("key"),
        be_bytes(F.col("event_count"), 8).alias("value"),
    )


def assign_day_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record's UTC-day window."""
    inp = auth_inputs(spark, base, need=["event_time"])
    events = clock.with_window(inp.valid(["arrival", "event_ms", "event_time"]))
    return events.select("arrival", "event_time", "window_start", "window_end")


def flag_late_records(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record marked late or accepted under the 5-minute grace rule."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    return inp.flagged(["arrival", "tenant_id", "event_ms"]).select(
        "arrival", "tenant_id", "window_start", "is_late"
    )


def count_updates(spark: SparkSession, base: str) -> DataFrame:
    """The running count of its window after each accepted record."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    acc = inp.accepted(["arrival", "tenant_id", "event_ms"])
    return windows.running_counts(acc).select("arrival", "tenant_id", "window_start", "event_count")


def late_records_per_window(spark: SparkSession, base: str) -> DataFrame:
    """Records each (tenant, day) window lost to lateness."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    late = inp.flagged(["arrival", "tenant_id", "event_ms"]).where(F.col("is_late"))
    return late.groupBy("tenant_id", "window_start").agg(F.count(F.lit(1)).alias("late_count"))


def window_close_points(spark: SparkSession, base: str) -> DataFrame:
    """For each populated day window, the arrival at which the clock closed it."""
    inp = auth_inputs(spark, base, need=[])
    points = inp.close_points()
    return points.select(F.timestamp_millis("window_ms").alias("window_start"), "close_arrival")


def grace_saved_records(spark: SparkSession, base: str) -> DataFrame:
    """Records counted only thanks to the grace period (late without it)."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    no_grace = inp.checked_points(DAY_MS, 0).for_join("window_ms", "close_arrival", renames={"close_arrival": "close0"})
    events = clock.flag_late(inp.valid(["arrival", "tenant_id", "event_ms"]), points=inp.checked_points())
    joined = events.join(no_grace, "window_ms", "left")
    saved = (~F.col("is_late")) & F.coalesce(F.col("close0") <= F.col("arrival"), F.lit(False))
    return joined.where(saved).select("arrival", "tenant_id", "window_start")


GRACE_MINUTES = (0, 5, 60, 360, 1440)


def grace_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and late record counts for several grace periods."""
    inp = auth_inputs(spark, base, need=[])
    events = clock.with_window(inp.valid(["arrival", "event_ms"]))
    for g in GRACE_MINUTES:
        pts = inp.checked_points(DAY_MS, g * 60_000).for_join(
            "window_ms", "close_arrival", renames={"close_arrival": f"c{g}"}
        )
        events = events.join(pts, "window_ms", "left")
    aggs = []
    for g in GRACE_MINUTES:
        late = F.coalesce(F.col(f"c{g}") <= F.col("arrival"), F.lit(False))
        aggs.append(F.sum(F.when(late, 1).otherwise(0)).alias(f"l{g}"))
    totals = events.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = [
        F.struct(F.lit(g).alias("grace_minutes"), (F.col("n") - F.col(f"l{g}")).alias("accepted"), F.col(f"l{g}").alias("late"))
        for g in GRACE_MINUTES
    ]
    out = totals.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.grace_minutes").cast("int").alias("grace_minutes"),
        F.coalesce(F.col("r.accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.col("r.late"), F.lit(0)).cast("bigint").alias("late"),
    )
    return out


def hourly_tenant_counts(spark: SparkSession, base: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Valid records per tenant in epoch-aligned windows of ``size_ms`` (default one hour)."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    events = clock.with_window(inp.valid(["tenant_id", "event_ms"]), size_ms)
    return windows.window_counts(events).select(
        "tenant_id", "window_start", "window_end", F.col("event_count").alias("records")
    )


def _day_counts(spark, base, extra: list[str]) -> DataFrame:
    inp = auth_inputs(spark, base, need=["tenant_id", "event_time", *extra])
    events = inp.valid(["tenant_id", "event_time", *extra])
    day = F.to_date(F.col("event_time"))
    return events.groupBy("tenant_id", day.alias("day"), *extra).agg(F.count(F.lit(1)).alias("records"))


def status_counts_per_tenant_day(spark: SparkSession, base: str) -> DataFrame:
    """Valid records per tenant, UTC day and status as decoded."""
    return _day_counts(spark, base, ["status"])


def auth_method_counts_per_tenant_day(spark: SparkSession, base: str) -> DataFrame:
    """Valid records per tenant, UTC day and source topic."""
    return _day_counts(spark, base, ["topic"])


def user_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid records per userId and UTC day."""
    inp = auth_inputs(spark, base, need=["user_id", "event_time"])
    events = inp.valid(["user_id", "event_time"])
    return events.groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records")
    )


def approx_distinct_users_per_tenant_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per tenant and UTC day (HyperLogLog++, about 1% error)."""
    inp = auth_inputs(spark, base, need=["tenant_id", "user_id", "event_time"])
    events = inp.valid(["tenant_id", "user_id", "event_time"])
    return events.groupBy("tenant_id", F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("users")
    )


def tenant_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last event time and volume per tenant."""
    inp = auth_inputs(spark, base, need=["tenant_id", "event_time"])
    events = inp.valid(["tenant_id", "event_time"])
    return events.groupBy("tenant_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("records"),
    )


def top_tenants_by_volume(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` tenants with most valid records, ties by name in code point order."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    per_tenant = inp.valid(["tenant_id"]).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("records"))
    # Code point order: compare UTF-8 bytes, which sort like code points.
    top = per_tenant.orderBy(F.col("records").desc(), F.encode("tenant_id", "UTF-8").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.encode("tenant_id", "UTF-8").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tenant_id", "records")


def failure_rate_per_tenant_day(spark: SparkSession, base: str) -> DataFrame:
    """Share of failed authentications per tenant and UTC day of valid records.

    Status is compared without regard to case (``Failure``, ``FAILURE``);
    a burst of failures for one tenant is the first sign of password guessing.
    """
    inp = auth_inputs(spark, base, need=["tenant_id", "status", "event_time"])
    events = inp.valid(["tenant_id", "status", "event_time"])
    failed = F.when(F.lower("status") == "failure", 1).otherwise(0)
    per_day = events.groupBy("tenant_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(failed).cast("bigint").alias("failures")
    )
    return per_day.withColumn("failure_rate", F.col("failures") / F.col("records"))


def new_users_per_tenant_day(spark: SparkSession, base: str) -> DataFrame:
    """Users seen for the first time per tenant and UTC day (first valid event by event time).

    The first sighting per (tenant, user) is a partial ``min`` aggregate, so a
    busy service account costs one row per task before the shuffle.
    """
    inp = auth_inputs(spark, base, need=["tenant_id", "user_id", "event_time"])
    events = inp.valid(["tenant_id", "user_id", "event_time"])
    first_seen = events.groupBy("tenant_id", "user_id").agg(F.min("event_time").alias("first_seen"))
    return first_seen.groupBy("tenant_id", F.to_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


def weekly_user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant, how many users of each first-login week log in again in later weeks.

    Weeks start on Monday, 00:00 UTC. Logins count once per user and week, so a busy account costs one row per
    task and week before the shuffle.
    """
    inp = auth_inputs(spark, base, need=["tenant_id", "user_id", "status", "event_time"])
    logins = inp.valid(["tenant_id", "user_id", "status", "event_time"]).where(F.lower("status") == "success")
    monday = F.to_date(F.date_trunc("week", "event_time")).alias("monday")
    weeks = logins.select("tenant_id", "user_id", monday).distinct()
    first = F.min("monday").over(Window.partitionBy("tenant_id", "user_id"))
    active = weeks.withColumn("cohort_week", first).groupBy("tenant_id", "cohort_week", "monday").agg(F.count(F.lit(1)).alias("active_users"))
    # Every user is active in the cohort's own week.
    cohort = F.max(F.when(F.col("monday") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("tenant_id", "cohort_week"))
    week = (F.date_diff("monday", "cohort_week") / 7).cast("int").alias("week")
    return active.select("tenant_id", "cohort_week", week, cohort.alias("cohort_users"), "active_users")
