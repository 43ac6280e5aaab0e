"""Ingest jobs: requests to conformed events published to the LDAP or Kerberos topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.operators import ingest, sinks
from authtally.session import apply_recommended_conf, job_dir
from authtally.sources import tables
from authtally.sources.registry import load_registry


#: DuckDB statement of route_requests_by_auth over the ingest_requests table.
ROUTE_REQUESTS_BY_AUTH_SQL = """
SELECT request_id,
       CASE WHEN auth = 'ldap' THEN 'ldap_auth_topic' ELSE 'kerberos_auth_topic' END AS topic,
       CASE WHEN auth = 'ldap' THEN 'ldap_auth_topic-value' ELSE 'kerberos_auth_topic-value' END AS subject
FROM ingest_requests
"""

#: DuckDB statement of ingest_rejects over the ingest_requests table.
INGEST_REJECTS_SQL = """
SELECT request_id, CASE WHEN tenant IS NULL THEN 'null_tenant' ELSE 'empty_tenant' END AS reason
FROM ingest_requests
WHERE tenant IS NULL OR length(tenant) = 0
"""


def route_requests_by_auth(spark: SparkSession, base: str) -> DataFrame:
    """Topic and schema subject of each ingest request."""
    return ingest.route_by_auth(tables.ingest_requests(spark, base)).select("request_id", "topic", "subject")


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Requests that cannot become events (null or empty tenant), with the reason."""
    req = tables.ingest_requests(spark, base)
    return req.select("request_id", ingest.tenant_reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def stamp_ingest_requests(spark: SparkSession, base: str, user: str = ingest.DEFAULT_USER) -> DataFrame:
    """Every request completed into event fields, whatever its tenant."""
    req = tables.ingest_requests(spark, base)
    return ingest.stamp(req, user).select(
        "request_id", "id", "event_date", "user_id", "tenant_id", "event_type", "status"
    )


def ingest_auth_requests(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Conform accepted requests to their topic's newest schema and publish them.

    Records go to one folder per topic, keyed by event id, with record
    timestamp = eventDate and the wire value; requests without a tenant, and
    events that the newest schema does not accept, go to a folder of rejects.
    The schema registry is resolved once for the whole job.
    """
    apply_recommended_conf(spark)
    registry = load_registry(spark, base)
    req = tables.ingest_requests(spark, base)
    out = out_path or job_dir(spark, "ingest_auth_requests")
    checked = ingest.checked_events(req, registry)
    events = checked.where(F.col("reason").isNull()).select("topic", "key", "value", "timestamp", "request_id")
    sinks.write_records(events, f"{out}/topics", "topic")
    rejects = checked.where(F.col("reason").isNotNull()).select("request_id", "reason")
    sinks.write_table(rejects, f"{out}/rejects")
    written = sinks.read_back(events, f"{out}/topics")
    from authtally.operators.decode import decode_auth

    decoded = decode_auth(written.withColumn("arrival", F.col("request_id")), registry)
    return decoded.select(
        "request_id",
        "topic",
        "schema_id",
        F.col("id").alias("event_id"),
        "event_date",
        "tenant_id",
        "event_type",
        "status",
        "timestamp",
    )


AUDITED_USER_SUBJECT = "audited-user-value"


def nest_audited_users(spark: SparkSession, base: str, rejects_path: str | None = None) -> DataFrame:
    """Audited-user records with a nested audit record, conforming to the newest schema.

    Rows that do not conform are written aside with the first failing field.
    """
    from authtally.operators import audits

    apply_recommended_conf(spark)
    schema = load_registry(spark, base).latest(AUDITED_USER_SUBJECT)
    nested = audits.nest(tables.user_audits(spark, base), schema)
    sinks.write_table(
        nested.where(F.col("reason").isNotNull()).select("id", "reason"),
        rejects_path or job_dir(spark, "nest_audited_users") + "/rejects",
    )
    return nested.where(F.col("reason").isNull()).drop("reason")
