"""Edge cases of the rules on small rows built here; the tenants, users and times are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from authtally.functions import conform as cf
from authtally.functions.eventtime import DAY_MS, event_ms_from_text_sql
from authtally.operators import clock, reports, windows
from authtally.sources.registry import parse_avro_record

JAN1 = 1704067200000  # 2024-01-01T00:00:00Z
MIN = 60_000


def test_window_and_grace_boundaries(spark):
    rows = [
        (1, "A", JAN1),
        (2, "A", JAN1 + DAY_MS - 1),
        (3, "B", JAN1 + DAY_MS),
        (4, "B", JAN1 + DAY_MS + 5 * MIN - 1),
        (5, "A", JAN1 + 60 * MIN),
        (6, "B", JAN1 + DAY_MS + 5 * MIN),
        (7, "A", JAN1 + 120 * MIN),
        (8, "A", JAN1 + 180 * MIN),
        (9, "A", JAN1 + DAY_MS + 600 * MIN),
    ]
    df = spark.createDataFrame(rows, "arrival bigint, tenant_id string, event_ms bigint")
    flagged = clock.flag_late(df)
    late = sorted(r["arrival"] for r in flagged.where("is_late").collect())
    assert late == [7, 8]
    counts = {
        (r["tenant_id"], r["window_ms"]): r["event_count"]
        for r in windows.window_counts(flagged.where("NOT is_late")).collect()
    }
    assert counts == {("A", JAN1): 3, ("B", JAN1 + DAY_MS): 3, ("A", JAN1 + DAY_MS): 1}
    final = JAN1 + DAY_MS + 600 * MIN
    closed = windows.window_counts(flagged.where("NOT is_late")).where(windows.closed_by(F.lit(final))).collect()
    assert [(r["tenant_id"], r["window_ms"], r["event_count"]) for r in closed] == [("A", JAN1, 3)]


def test_event_time_text(spark):
    values = ["1000", "+1000", "abc", "", "1.5", " 12 ", "9223372036854775808", "-1", "9223372036854775807", "0", "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.selectExpr(f"{event_ms_from_text_sql('t')}").collect()]
    assert got == [1000, 1000, None, None, None, None, None, None, None, 0, None]


def test_report_range_and_json(spark):
    counts = spark.createDataFrame(
        [("Acme", dt.datetime(2024, 1, 1), 3), ("Acme", dt.datetime(2024, 1, 2), 2), ("Acme", dt.datetime(2024, 1, 4), 5)],
        "tenant_id string, window_start timestamp, event_count bigint",
    )
    noon, midnight = dt.datetime(2024, 1, 4, 12), dt.datetime(2024, 1, 4)
    requests = spark.createDataFrame(
        [(1, noon, "Acme", 0), (2, noon, "Acme", 1), (3, noon, "Acme", 3), (4, midnight, "Acme", 3), (5, noon, "acme", 3),
         (6, noon, None, 3), (7, noon, "Acme", None)],
        "request_id bigint, asked_at timestamp, tenant string, days bigint",
    )
    got = {r["request_id"]: r for r in reports.answer_requests(requests, counts).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert {k: got[k]["total"] for k in got} == {1: 0, 2: 5, 3: 7, 4: 10, 5: 0}
    assert got[3]["report_json"] == '{"2024-01-02":2,"2024-01-04":5,"tenant":"Acme","Total number of events":7}'
    assert json.loads(got[1]["report_json"]) == {"tenant": "Acme", "Total number of events": 0}
    west = {r["request_id"]: r for r in reports.answer_requests(requests, counts, zone="America/New_York").collect()}
    assert sorted(west[3]["days"]) == ["2024-01-01", "2024-01-03"]


def test_conform_bodies(spark):
    schema = parse_avro_record(
        7,
        json.dumps(
            {
                "type": "record",
                "name": "T",
                "fields": [{"name": "id", "type": "string"}, {"name": "status", "type": "string", "default": "Success"}],
            }
        ),
    )
    bodies = ['{"id":"1","status":"Failure","extra":1}', '{"id":"1"}', '{"id":1}', '{"id":null}', "{}", "{x", "[1]"]
    df = spark.createDataFrame([(b, 7) for b in bodies], "body string, sid int")
    out = cf.conform_frame(df, "body", "sid", {7: schema}, [("id", "id"), ("status", "status")]).collect()
    assert [(r["_reason"], r["id"], r["status"]) for r in out] == [
        (None, "1", "Failure"),
        (None, "1", "Success"),
        ("wrong_type", None, None),
        ("null", None, None),
        ("missing", None, None),
        ("malformed", None, None),
        ("malformed", None, None),
    ]
