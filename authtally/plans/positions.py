"""Jobs over the positions that the live job saved: how fresh reports are, and whether each record was read once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtally.functions.eventtime import HOUR_MS
from authtally.operators.as_of import totals_as_of
from authtally.operators.clock import ROWS_PER_BLOCK, equal_blocks
from authtally.plans.common import auth_inputs, keep
from authtally.sources import tables

PARTITION = ["topic", "partition"]
#: Offsets of one topic partition that one task puts in order.
OFFSETS_PER_BLOCK = 1_000_000
HOUR_US = HOUR_MS * 1000


def _newest_as_of(shown: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``asked`` with ``newest_ms``: the newest event with the same keys that showed by ``at_us``."""
    hour = F.floor(F.col("at_us") / F.lit(HOUR_US)).cast("bigint").alias("_block")
    # Hours are totalled from the events themselves, so that only one row per hour and task is shuffled for them.
    return totals_as_of(shown, asked, keys, "at_us", "newest_ms", F.max, HOUR_US, shown.select(*keys, hour, "newest_ms"))


def report_request_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per report request, the age of the newest event that the live job had counted when it was asked.

    A record was counted once a save reached its offset, and an event time ahead of the request does not show.
    Both together mean that the later of the two moments has passed, so each request needs one look-up in time.
    """
    inp = auth_inputs(spark, base, need=["tenant_id"])
    inp.decoded().count()  # Fills the persisted rows; the clock reads them twice at once, and would decode them twice.
    accepted = inp.accepted(["arrival", *PARTITION, "offset", "tenant_id", "event_ms"])
    # The first save at or beyond a record's offset, found by counting offsets backwards.
    saves = tables.saved_positions(spark, base).select(*PARTITION, (-F.col("offset")).alias("back"), F.unix_micros("saved_at").alias("saved_us"))
    records = keep(accepted.select(*PARTITION, (-F.col("offset")).alias("back"), "tenant_id", "event_ms"))
    counted = totals_as_of(saves, records, PARTITION, "back", "saved_us", F.min, OFFSETS_PER_BLOCK)
    shown = keep(counted.where("saved_us is not null").select(
        "tenant_id", F.greatest(F.col("saved_us"), F.col("event_ms") * 1000).alias("at_us"), F.col("event_ms").alias("newest_ms")
    ))
    requests = tables.report_requests(spark, base).where("tenant is not null and days is not null")
    asked = requests.select("request_id", F.col("tenant").alias("tenant_id"), F.unix_micros("asked_at").alias("at_us"))
    any_tenant = keep(_newest_as_of(shown, asked, []).withColumnRenamed("newest_ms", "any_ms"))
    both = _newest_as_of(shown, any_tenant, ["tenant_id"])
    asked_ms = F.floor(F.col("at_us") / F.lit(1000))
    return both.select(
        "request_id",
        F.timestamp_millis("any_ms").alias("newest_event"), (asked_ms - F.col("any_ms")).alias("age_ms"),
        F.timestamp_millis("newest_ms").alias("tenant_newest_event"), (asked_ms - F.col("newest_ms")).alias("tenant_age_ms"),
    )


def read_ranges(saves: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """(topic, partition, after, upto): the offsets that each save reports as read, from the one before it up to its own.

    Saves go by time, then save_id. The first of a topic partition reports all from the earliest record (``after`` is
    null); one that is not above the save before it reports none.
    """
    rows = saves.select(*PARTITION, F.unix_micros("saved_at").alias("at"), "save_id", "offset")
    block, _ = equal_blocks(rows, "at", rows_per_block)
    blocked = rows.withColumn("block", block)
    lasts = blocked.groupBy(*PARTITION, "block").agg(F.max_by("offset", F.struct("at", "save_id")).alias("last"))
    lasts = lasts.withColumn("entering", F.lag("last").over(Window.partitionBy(*PARTITION).orderBy("block"))).drop("last")
    order = Window.partitionBy(*PARTITION, "block").orderBy("at", "save_id")
    known = blocked.withColumn("previous", F.lag("offset").over(order)).join(lasts, [*PARTITION, "block"])
    after = F.coalesce("previous", "entering")
    return known.select(*PARTITION, after.alias("after"), F.col("offset").alias("upto")).where("after is null or upto > after")


def counted_once_audit(spark: SparkSession, base: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Per tenant and UTC day, the valid records that the live job never read, or read again after a restart.

    Days on which every record was read once have no row.
    """
    inp = auth_inputs(spark, base, need=["tenant_id"])
    ranges = read_ranges(tables.saved_positions(spark, base), rows_per_block)
    # A range adds one reading from its first offset on and takes it back behind its last.
    begins = ranges.select(*PARTITION, F.coalesce(F.col("after") + 1, F.lit(0)).alias("offset"), F.lit(1).alias("reads"))
    ends = ranges.select(*PARTITION, (F.col("upto") + 1).alias("offset"), F.lit(-1).alias("reads"))
    records = inp.valid([*PARTITION, "offset", "tenant_id", "event_ms"])
    read = totals_as_of(begins.unionByName(ends), records, PARTITION, "offset", "reads", F.sum, OFFSETS_PER_BLOCK)
    reads = F.coalesce("reads", F.lit(0))
    count = lambda condition: F.count(F.when(condition, 1))
    days = read.groupBy("tenant_id", F.to_date(F.timestamp_millis("event_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), count(reads == 0).alias("unread"), count(reads > 1).alias("reread"),
        F.sum(F.greatest(reads - 1, F.lit(0))).cast("bigint").alias("extra_reads"),
    )
    return days.where("unread + reread > 0")
