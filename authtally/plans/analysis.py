"""Analysis jobs: clock lag, re-sent events and tenant spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.functions.tenants import normalized
from authtally.operators import clock
from authtally.plans.common import auth_inputs

#: Lag buckets: label and lower bound in ms (each bucket ends where the next starts).
LAG_BUCKETS = (
    ("<1s", 0),
    ("1s-1m", 1_000),
    ("1m-5m", 60_000),
    ("5m-1h", 300_000),
    ("1h-1d", 3_600_000),
    (">=1d", 86_400_000),
)


def _lags(spark, base) -> DataFrame:
    inp = auth_inputs(spark, base, need=[])
    clocked = clock.stream_clock(inp.valid(["arrival", "event_ms"]))
    return clocked.select((F.col("clock_ms") - F.col("event_ms")).alias("lag_ms"))


def lag_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How far valid records trail the shared clock when they arrive, in fixed buckets."""
    lags = _lags(spark, base)
    label = None
    for name, lo in reversed(LAG_BUCKETS):
        cond = F.col("lag_ms") >= lo
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    counted = lags.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))
    all_buckets = lags.sparkSession.createDataFrame([(n, i) for i, (n, _) in enumerate(LAG_BUCKETS)], "bucket string, ord int")
    return (
        all_buckets.join(F.broadcast(counted), "bucket", "left")
        .select("bucket", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


LAG_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag quantiles (rank error about 1/accuracy of the records)."""
    lags = _lags(spark, base)
    qs = F.percentile_approx("lag_ms", list(LAG_QUANTILES), accuracy)
    values = lags.agg(qs.alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "lag_ms")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in LAG_QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("lag_ms").cast("bigint").alias("lag_ms"),
    )


def resent_events(spark: SparkSession, base: str) -> DataFrame:
    """Event ids carried by two or more records."""
    inp = auth_inputs(spark, base, need=["id"])
    per_id = inp.decodable(["arrival", "id"]).groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    return per_id.where(F.col("copies") >= 2)


def tenant_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Tenants spelled several ways that differ only in case or surrounding white space."""
    inp = auth_inputs(spark, base, need=["tenant_id"])
    events = inp.decodable(["tenant_id"]).where(F.col("tenant_id").isNotNull())
    per_spelling = events.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
    per_norm = per_spelling.groupBy(normalized("tenant_id").alias("norm")).agg(
        F.array_sort(F.collect_list("tenant_id")).alias("variants"), F.sum("n").cast("bigint").alias("records")
    )
    return per_norm.where(F.size("variants") >= 2)
