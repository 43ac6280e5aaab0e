"""Jobs that look for misuse: failure bursts, guessed passwords and accounts nobody uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS, HOUR_MS, window_start_ms
from authtally.operators import changelog, clock
from authtally.plans.common import auth_inputs
from authtally.session import shared_dir
from authtally.sources import tables

SUCCESS, FAILURE = "success", "failure"


def failure_bursts(spark: SparkSession, base: str, multiple: int = 3) -> DataFrame:
    """Per tenant, the hours with more than ``multiple`` times its usual number of failed authentications.

    Usual is the mean over the tenant's hours that have any failure. The comparison is made in whole numbers.
    """
    inp = auth_inputs(spark, base, need=["tenant_id", "status"])
    failed = inp.valid(["tenant_id", "status", "event_ms"]).where(F.lower("status") == FAILURE)
    hours = failed.groupBy("tenant_id", window_start_ms("event_ms", HOUR_MS).alias("hour_ms")).agg(F.count(F.lit(1)).alias("failures"))
    # One row per hour and tenant is left, so a tenant's hours fit one task.
    tenant = Window.partitionBy("tenant_id")
    totals = hours.withColumns({"total": F.sum("failures").over(tenant), "hours": F.count(F.lit(1)).over(tenant)})
    return totals.where(F.col("failures") * F.col("hours") > F.lit(multiple) * F.col("total")).select(
        "tenant_id", F.timestamp_millis("hour_ms").alias("hour_start"), "failures", (F.col("total") / F.col("hours")).alias("usual_failures")
    )


def runs_before_success(
    attempts: DataFrame, min_failures: int = 3, rows_per_block: int = clock.ROWS_PER_BLOCK, times: DataFrame | None = None
) -> DataFrame:
    """Successes that directly follow at least ``min_failures`` failures of the same user, with the run's length and start.

    ``attempts`` has arrival, user_id, tenant_id, event_ms and the boolean ``succeeded``. One service account may
    hold a large share of them, so time is cut into blocks. Runs that lie within a block are complete; only the
    piece before a block's first success and the one after its last are joined to their neighbours. Blocks are cut
    by the event_ms of ``times``, by default the attempts; rows that are cheaper to read and lie alike do as well.
    """
    shared_dir(attempts.sparkSession)
    block, _ = clock.equal_blocks(attempts if times is None else times, "event_ms", rows_per_block)
    before = Window.partitionBy("user_id", "block").orderBy("event_ms", "arrival").rowsBetween(Window.unboundedPreceding, -1)
    won = F.when(F.col("succeeded"), 1).otherwise(0)
    numbered = attempts.withColumn("block", block).withColumn("piece", F.coalesce(F.sum(won).over(before), F.lit(0)))

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("user_id", *keys).agg(F.sum("failures").alias("failures"), F.min("first_ms").alias("first_ms"), F.max("success").alias("success"))

    lost = ~F.col("succeeded")
    pieces = summed(
        numbered.select(
            "user_id", "block", "piece", F.when(lost, 1).otherwise(0).alias("failures"), F.when(lost, F.col("event_ms")).alias("first_ms"),
            F.when(F.col("succeeded"), F.struct("arrival", "tenant_id", "event_ms")).alias("success"),
        ),
        "block", "piece",
    )
    inner = (F.col("piece") > 0) & F.col("success").isNotNull()
    # Most successes follow no run, so little is left. It is read twice, the attempts only once.
    pieces = pieces.where(~inner | (F.col("failures") >= min_failures)).checkpoint()
    # At most two of these pieces per user and block are left.
    earlier = Window.partitionBy("user_id").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)
    outer = summed(pieces.where(~inner).withColumn("run", F.count("success").over(earlier)), "run")
    columns = ["user_id", "failures", "first_ms", "success"]
    runs = pieces.where(inner).select(*columns).unionByName(outer.select(*columns))
    return runs.where(F.col("success").isNotNull() & (F.col("failures") >= min_failures)).select(
        "success.arrival", "user_id", "success.tenant_id", F.timestamp_millis("success.event_ms").alias("event_time"), "failures",
        F.timestamp_millis("first_ms").alias("first_failure"),
    )


def success_after_failures(
    spark: SparkSession, base: str, min_failures: int = 3, rows_per_block: int = clock.ROWS_PER_BLOCK
) -> DataFrame:
    """Successful authentications right after a run of failures of the same user: possibly guessed passwords.

    A re-sent event is no second attempt: of events with one id, the first to arrive counts.
    """
    inp = auth_inputs(spark, base, need=["id", "user_id", "tenant_id", "status"])
    events = inp.decoded().where(F.col("reason").isNull() & F.col("user_id").isNotNull())
    no_id = F.when(F.col("id").isNull(), F.col("arrival")).alias("no_id")
    status = F.lower("status")
    succeeded = F.when(status.isin(SUCCESS, FAILURE), status == SUCCESS).alias("succeeded")
    # Redelivered copies have the id and arrival of their record, so they go here too.
    first = events.groupBy("id", no_id).agg(F.min(F.struct("arrival", "event_ms", "user_id", "tenant_id", succeeded)).alias("e"))
    attempts = first.where("e.succeeded is not null").select("e.*")
    return runs_before_success(attempts, min_failures, rows_per_block, inp.valid_with_copies())


def dormant_users(spark: SparkSession, base: str, now: str | None = None, days: int = 30) -> DataFrame:
    """Live users without a successful authentication in the ``days`` up to ``now``, with their last one before.

    ``now`` is a UTC time, by default the highest event time of all valid records.
    """
    inp = auth_inputs(spark, base, need=["user_id", "status"])
    latest = inp.valid_with_copies().agg(F.max("event_ms")).first()[0] if now is None else None
    now_us = F.unix_micros(F.to_timestamp(F.lit(now))) if now is not None else F.lit(latest).cast("bigint") * 1000
    logins = (
        inp.valid(["user_id", "status", "event_ms"])
        .where((F.lower("status") == SUCCESS) & (F.col("event_ms") * 1000 <= now_us))
        .groupBy(F.col("user_id").alias("_login"))
        .agg(F.max("event_ms").alias("last_ms"))
    )
    users = changelog.live_users(changelog.user_versions(tables.user_records(spark, base), inp.registry))
    joined = users.join(logins, users["user_id"] == logins["_login"], "left")
    dormant = F.col("last_ms").isNull() | (F.col("last_ms") * 1000 <= now_us - F.lit(days * DAY_MS * 1000))
    return joined.where(dormant).select(
        "user_id", "tenant_id", "name", "last_name", F.col("timestamp").alias("changed_at"), F.timestamp_millis("last_ms").alias("last_login")
    )
