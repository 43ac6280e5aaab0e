"""Report requests answered from the window store of the live topology, as of the moment they ask about.

A request sees the records that arrived before the stream clock passed its
``asked_at``. The store keeps by how much each clock value raised each window,
so a request finds its counts however late it comes and however the records
were cut into batches.

Requests are answered in rounds. A round fixes how far the clock and the
requests have come, then answers every request whose moment has passed by that
and was not covered by the round before. A round that was cut short is repeated
with the same bounds, so each request is answered once. Requests ahead of the
clock wait; until then their answer shows the store as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS, HOUR_MS
from authtally.operators import reports
from authtally.operators.as_of import totals_as_of
from authtally.operators.sinks import COMMIT_MARKER, write_batch
from authtally.operators.windows import DEFAULT_RETENTION_MS
from authtally.streaming.exact import _exists, read_last, read_state

RETENTION_DAYS = DEFAULT_RETENTION_MS // DAY_MS

REQUESTS = "request_id bigint, asked_at timestamp, tenant string, days bigint"


def counts_seen(requests: DataFrame, changes: DataFrame, hourly: DataFrame, retention_days: int = RETENTION_DAYS, zone: str = "UTC") -> DataFrame:
    """(request_id, tenant, window_start, event_count): the windows that each request reports on, as it sees them.

    ``changes`` and ``hourly`` are the versions that ``ExactDayCounter`` keeps. A window is reported if it starts
    within the request's days and less than ``retention_days`` before the highest event time seen at ``asked_at``.
    A request without such windows keeps one row.
    """
    lower, upper = reports.trailing_bounds(F.col("asked_at"), F.col("days"), zone)
    asked = requests.select("request_id", "tenant", F.unix_millis("asked_at").alias("at_ms"), lower.alias("lower"), upper.alias("upper"))
    # The day of the highest event time seen decides which windows are kept: one row per day of the clock.
    days = hourly.groupBy(F.floor(F.col("first_ms") / DAY_MS).alias("newest")).agg(F.min("first_ms").alias("at_ms"))
    asked = totals_as_of(days, asked, [], "at_ms", "newest", F.max, DAY_MS)
    first = F.greatest(
        F.ceil(F.unix_micros("lower") / F.lit(DAY_MS * 1000)), F.col("newest") - F.lit(retention_days - 1)
    )
    last = F.least(F.floor(F.unix_micros("upper") / F.lit(DAY_MS * 1000)), F.floor(F.col("at_ms") / DAY_MS))
    days_asked = F.when((first <= last) & F.col("newest").isNotNull(), F.sequence(first, last))
    probes = asked.select("request_id", F.col("tenant").alias("tenant_id"), "at_ms", F.explode_outer(days_asked).alias("day"))
    probes = probes.select("request_id", "tenant_id", "at_ms", (F.col("day") * F.lit(DAY_MS)).alias("window_ms"))
    sums = hourly.select("tenant_id", "window_ms", F.col("hour").alias("_block"), "n")
    found = totals_as_of(changes.withColumnRenamed("clock_ms", "at_ms"), probes, ["tenant_id", "window_ms"], "at_ms", "n", F.sum, HOUR_MS, sums)
    return found.select(
        "request_id", F.col("tenant_id").alias("tenant"), F.timestamp_millis("window_ms").alias("window_start"), F.col("n").alias("event_count")
    )


class ReportAnswers:
    """Keeps requests and their answers below ``root``; reads the window store at ``store``."""

    def __init__(self, root: str, store: str, zone: str = "UTC"):
        self.root, self.store, self.zone = root, store, zone

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: keep the requests that name a tenant and a number of days."""
        whole = batch.where(F.col("tenant").isNotNull() & F.col("days").isNotNull())
        write_batch(whole.select("request_id", "asked_at", "tenant", "days"), os.path.join(self.root, "requests"), batch_id)

    def _requests(self, spark: SparkSession) -> DataFrame:
        found = read_state(spark, self.root, "requests")
        return spark.createDataFrame([], REQUESTS + ", batch_id int") if found is None else found

    def _round(self, spark: SparkSession, number: int) -> tuple[int, int]:
        """The clock and the last batch of requests that a round covers; below everything before the first round."""
        if number < 0:
            return -1, -1
        row = spark.read.parquet(os.path.join(self.root, "rounds", f"batch_id={number}")).first()
        return row["clock_ms"], row["requests"]

    def _last_round(self, spark: SparkSession) -> int:
        rounds = read_state(spark, self.root, "rounds")
        last = None if rounds is None else rounds.agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    @staticmethod
    def _covered(bounds: tuple[int, int]) -> Column:
        clock_ms, requests = bounds
        return (F.unix_millis("asked_at") < F.lit(clock_ms)) & (F.col("batch_id") <= F.lit(requests))

    def _answer(self, spark: SparkSession, requests: DataFrame) -> DataFrame:
        hourly = read_state(spark, self.store, "hourly")
        if hourly is None:
            nothing = requests.selectExpr("request_id", "tenant", "cast(null as timestamp) as window_start", "cast(null as bigint) as event_count")
            return reports.render_reports(nothing, self.zone)
        span = requests.agg(F.min(F.unix_millis("asked_at")), F.max(F.unix_millis("asked_at"))).first()
        low, high = (0, 0) if span[0] is None else (span[0] - span[0] % HOUR_MS, span[1])
        # Only the hours that requests ask about are read one clock value at a time.
        changes = read_state(spark, self.store, "changes").where(F.col("clock_ms").between(low, high))
        return reports.render_reports(counts_seen(requests, changes, hourly, zone=self.zone), self.zone)

    def answer_due(self, spark: SparkSession) -> None:
        """Finish a round that was cut short, then answer the requests whose moment has passed since."""
        last = self._last_round(spark)
        if last >= 0:
            self._run(spark, last)
        clock = read_state(spark, self.store, "clock")
        now = None if clock is None else clock.agg(F.max("clock_ms")).first()[0]
        taken = self._requests(spark).agg(F.max("batch_id")).first()[0]
        if now is None or taken is None or self._round(spark, last) == (now, taken):
            return
        bounds = spark.createDataFrame([(int(now), int(taken))], "clock_ms bigint, requests bigint")
        write_batch(bounds, os.path.join(self.root, "rounds"), last + 1)
        self._run(spark, last + 1)

    def _run(self, spark: SparkSession, number: int) -> None:
        answers = os.path.join(self.root, "answers")
        if _exists(spark, os.path.join(answers, f"batch_id={number}", COMMIT_MARKER)):
            return
        due = self._covered(self._round(spark, number)) & ~self._covered(self._round(spark, number - 1))
        write_batch(self._answer(spark, self._requests(spark).where(due)), answers, number)

    def current(self, spark: SparkSession) -> DataFrame:
        """Every request's answer: final ones as written, those of waiting requests from the store as it is now."""
        waiting = self._requests(spark).where(~self._covered(self._round(spark, self._last_round(spark))))
        out = self._answer(spark, waiting)
        answered = read_state(spark, self.root, "answers")
        return out if answered is None else answered.select(*out.columns).unionByName(out)
