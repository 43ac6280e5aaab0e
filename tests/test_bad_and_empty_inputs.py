"""Bodies with trailing text, inputs without any valid row, large registries and extreme requests."""

import datetime

import pytest
from pyspark.sql import functions as F

from authtally.functions.conform import conform_frame
from authtally.operators.reports import answer_requests
from authtally.plans import counting, ingest
from authtally.sources import registry, tables

SCHEMA = '{"type": "record", "name": "A", "fields": [{"name": "a", "type": "long"}]}'


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"a":1}', None),
        (' {"a":1} ', None),
        # Deliberately broken bodies, made up for this test.
        ('{"a":1} x', "malformed"),
        ('{"a":1}}', "malformed"),
        ('{"a":1}] x', "malformed"),
        ('{"a":1},{"a":2}', "malformed"),
        ('[{"a":1}]', "malformed"),
        ("1", "malformed"),
        ("", "malformed"),
    ],
)
def test_only_one_json_object_is_a_body(spark, body, reason):
    df = spark.createDataFrame([(7, body)], "sid int, body string")
    out = conform_frame(df, "body", "sid", {7: registry.parse_avro_record(7, SCHEMA)}, [("a", "a")]).first()
    assert (out["_reason"], out["a"]) == (reason, None if reason else "1")


@pytest.fixture(scope="module")
def without_valid_rows(spark, sf001, tmp_path_factory):
    """The tables with tombstones only and requests without a tenant."""
    base = str(tmp_path_factory.mktemp("empty"))
    for name in ("schema_versions", "user_records"):
        tables.read_table(spark, sf001, name).write.parquet(f"{base}/{name}.parquet")
    tables.read_table(spark, sf001, "auth_records").withColumn("value", F.lit(None).cast("binary")).write.parquet(f"{base}/auth_records.parquet")
    tables.read_table(spark, sf001, "ingest_requests").withColumn("tenant", F.lit(None).cast("string")).write.parquet(f"{base}/ingest_requests.parquet")
    return base


@pytest.mark.parametrize("job", [ counting.current_window_counts, ingest.ingest_auth_requests])
def test_jobs_that_write_nothing_return_no_rows(spark, without_valid_rows, job):
    assert job(spark, without_valid_rows).collect() == []


def test_registry_of_any_size_resolves(spark, sf001, tmp_path):
    others = spark.range(10_001).selectExpr("concat('other-', id) as subject", "1 as version", "cast(id + 100000 as int) as schema_id", "'AVRO' as schema_type", f"'{SCHEMA}' as schema", "timestamp'2025-01-01' as registered_at")
    known = tables.schema_versions(spark, sf001)
    known.unionByName(others.select(*[F.col(c).cast(known.schema[c].dataType).alias(c) for c in known.columns])).write.parquet(f"{tmp_path}/schema_versions.parquet")
    assert registry.load_registry(spark, str(tmp_path)) == registry.load_registry(spark, sf001)


def test_reports_for_odd_tenants_and_day_counts(spark):
    now = datetime.datetime(2025, 3, 9, 12)
    requests = spark.createDataFrame([(1, now, "a\u2028b", 1), (2, now, "t", 10**12), (3, now, "t", -(10**12))], "request_id long, asked_at timestamp, tenant string, days long")
    counts = spark.createDataFrame([("t", datetime.datetime(2025, 3, 1), 5)], "tenant_id string, window_start timestamp, event_count long")
    got = {r["request_id"]: r["report_json"] for r in answer_requests(requests, counts).collect()}
    assert got[1] == '{"tenant":"a\u2028b","Total number of events":0}'
    assert got[2] == '{"2025-03-01":5,"tenant":"t","Total number of events":5}'
    assert got[3] == '{"tenant":"t","Total number of events":0}'


def test_records_are_decoded_where_they_are_read(spark, sf001, capsys):
    tables.auth_records(spark, sf001).explain()
    assert "Exchange" not in capsys.readouterr().out
