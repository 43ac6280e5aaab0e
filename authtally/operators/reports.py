"""Range reads of the window-count table and last-N-days reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
#: More days than lie between the first and the last date a timestamp can hold.
MOST_DAYS = 4_000_000


def fetch_windows(counts: DataFrame, tenant: str, start: str, end: str) -> DataFrame:
    """One tenant's windows (exact name) with start in [start, end], oldest first."""
    return (
        counts.where(
            (F.col("tenant_id") == F.lit(tenant))
            & (F.col("window_start") >= F.to_timestamp(F.lit(start)))
            & (F.col("window_start") <= F.to_timestamp(F.lit(end)))
        )
        .orderBy("window_start")
    )


def end_of_day(now: Column, zone: str = "UTC") -> Column:
    """23:59:59 of ``now``'s date in ``zone``, read as a UTC instant."""
    local_date = F.to_date(F.from_utc_timestamp(now, zone))
    return F.to_timestamp(F.concat(F.date_format(local_date, "yyyy-MM-dd"), F.lit(" 23:59:59")))


def trailing_bounds(now: Column, days: Column, zone: str = "UTC") -> tuple[Column, Column]:
    """[now - days * 24h, end of now's day]; the lower bound is not rounded to midnight.

    Day counts beyond MOST_DAYS reach past every storable date and mean the same as that many.
    """
    days = F.greatest(F.least(days, F.lit(MOST_DAYS)), F.lit(-MOST_DAYS))
    lower = F.timestamp_micros(F.unix_micros(now) - days * F.lit(DAY_SECONDS * 1_000_000))
    return lower, end_of_day(now, zone)


def day_label(ts: Column, zone: str = "UTC") -> Column:
    return F.date_format(F.from_utc_timestamp(ts, zone), "yyyy-MM-dd")


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal (standard escaping, non-ASCII kept)."""
    quoted = F.to_json(F.array(text))
    return F.regexp_extract(quoted, r"(?s)^\[(.*)\]$", 1)


def report_json(days: Column, tenant: Column, total: Column) -> Column:
    """``{"yyyy-MM-dd":n,...,"tenant":"...","Total number of events":total}`` with days ascending."""
    entries = F.transform(
        F.array_sort(F.map_entries(days)),
        lambda e: F.concat(json_string(e["key"]), F.lit(":"), e["value"].cast("string")),
    )
    head = F.concat_ws(",", entries)
    rest = F.concat(
        F.lit('"tenant":'), json_string(tenant), F.lit(',"Total number of events":'), total.cast("string")
    )
    body = F.when(F.size(entries) > 0, F.concat(head, F.lit(","), rest)).otherwise(rest)
    return F.concat(F.lit("{"), body, F.lit("}"))


def answer_requests(requests: DataFrame, counts: DataFrame, zone: str = "UTC", broadcast: bool = False) -> DataFrame:
    """One report per request with a tenant and a day count: days map, total and JSON.

    ``requests`` has request_id, asked_at, tenant, days; ``counts`` has
    tenant_id, window_start, event_count. A request sees the windows of
    exactly its tenant whose start lies in [asked_at - days x 24h, end of
    asked_at's day]; days without counts are absent and the total is 0.
    ``broadcast`` ships the count table to the requests; pass it only for a
    count table whose size was checked.
    """
    req = requests.where(F.col("tenant").isNotNull() & F.col("days").isNotNull())
    lower, upper = trailing_bounds(F.col("asked_at"), F.col("days"), zone)
    req = req.select("request_id", "tenant", lower.alias("lo"), upper.alias("hi"))
    c = counts.withColumnRenamed("tenant_id", "c_tenant")
    if broadcast:
        c = F.broadcast(c)
    cond = (
        (F.col("tenant") == F.col("c_tenant"))
        & (F.col("window_start") >= F.col("lo"))
        & (F.col("window_start") <= F.col("hi"))
    )
    return render_reports(req.join(c, cond, "left"), zone)


def render_reports(counted: DataFrame, zone: str = "UTC") -> DataFrame:
    """One report per request from ``counted``: request_id, tenant, window_start and event_count.

    A row without a count adds no day; a request keeps at least one row, so that it gets a total of 0.
    """
    label = day_label(F.col("window_start"), zone)
    entry = F.when(F.col("event_count").isNotNull(), F.struct(label.alias("k"), F.col("event_count").alias("v")))
    per_request = counted.groupBy("request_id", "tenant").agg(
        F.collect_list(entry).alias("entries"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("total"),
    )
    days = F.map_from_entries(F.array_sort(F.col("entries")))
    out = per_request.select("request_id", "tenant", days.alias("days"), "total")
    return out.select(
        "request_id", "tenant", "days", "total", report_json(F.col("days"), F.col("tenant"), F.col("total")).alias("report_json")
    )
