"""Turning ingest requests into auth events.

An ingest call names a tenant and an auth method. The method picks the topic
(exactly ``ldap`` picks the LDAP topic, anything else Kerberos); the event
gets a fresh id, the receive time as its eventDate, a configured user, the
fixed type ``Auth-Event`` and status ``Success``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtally.sources.registry import Registry, value_subject
from authtally.sources.topics import KERBEROS_TOPIC, LDAP_TOPIC

#: The auth method routed to the LDAP topic; every other value goes to Kerberos.
LDAP_METHOD = "ldap"
EVENT_TYPE = "Auth-Event"
EVENT_STATUS = "Success"
DEFAULT_USER = "svc-ingest@example.test"

NULL_TENANT = "null_tenant"
EMPTY_TENANT = "empty_tenant"


def route_by_auth(requests: DataFrame, auth: str = "auth") -> DataFrame:
    """Add ``topic`` and ``subject`` from the auth method (case-sensitive, untrimmed)."""
    topic = F.when(F.col(auth) == F.lit(LDAP_METHOD), F.lit(LDAP_TOPIC)).otherwise(F.lit(KERBEROS_TOPIC))
    return requests.withColumn("topic", topic).withColumn("subject", F.concat(F.col("topic"), F.lit("-value")))


def tenant_reject_reason(tenant: str = "tenant") -> Column:
    """``null_tenant`` / ``empty_tenant`` or null; white space alone is a tenant."""
    t = F.col(tenant)
    return F.when(t.isNull(), F.lit(NULL_TENANT)).when(F.length(t) == 0, F.lit(EMPTY_TENANT))


def fresh_event_id(seed: Column, nonce: str | None = None) -> Column:
    """A version-4 style UUID text derived from ``seed`` and a per-run nonce.

    Unique per seed within a run and new for every run, yet stable when a
    task is retried, unlike ``uuid()``, so recomputed partitions keep their ids.
    """
    run = nonce or uuid.uuid4().hex
    h = F.sha2(F.concat(F.lit(run + ":"), seed.cast("string")), 256)
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def stamp(requests: DataFrame, user: str = DEFAULT_USER, nonce: str | None = None) -> DataFrame:
    """Complete requests into event fields: id, event_date, user_id, tenant_id, event_type, status."""
    return requests.select(
        "*",
        fresh_event_id(F.col("request_id"), nonce).alias("id"),
        F.unix_millis("received_at").cast("string").alias("event_date"),
        F.lit(user).alias("user_id"),
        F.col("tenant").alias("tenant_id"),
        F.lit(EVENT_TYPE).alias("event_type"),
        F.lit(EVENT_STATUS).alias("status"),
    )


def latest_schema_ids(registry: Registry, topics=(LDAP_TOPIC, KERBEROS_TOPIC)) -> Column:
    """The newest schema id of ``<topic>-value`` for the row's topic (resolved once per job)."""
    out = None
    for t in topics:
        sid = registry.latest_id(value_subject(t))
        out = F.when(F.col("topic") == t, F.lit(sid)) if out is None else out.when(F.col("topic") == t, F.lit(sid))
    return out.cast("int")


def event_body(event_date: str = "event_date") -> Column:
    """The JSON body of an event with the fields that a request can fill."""
    return F.to_json(
        F.struct(
            F.col("id"),
            F.col(event_date).alias("eventDate"),
            F.col("user_id").alias("userId"),
            F.col("tenant_id").alias("tenantId"),
            F.col("event_type").alias("eventType"),
            F.col("status"),
        )
    )


def checked_events(requests: DataFrame, registry: Registry, user: str = DEFAULT_USER, nonce: str | None = None) -> DataFrame:
    """Every request as a decoded event with topic, schema id, record timestamp, key and wire value.

    ``reason`` is null for events to publish. Otherwise it names what is wrong
    with the tenant, or why the body does not decode under the newest schema of
    its topic, such as a required field that requests cannot fill.
    """
    from authtally.functions.wire import encode_value
    from authtally.operators.decode import decode_auth

    events = stamp(route_by_auth(requests), user, nonce)
    records = events.select(
        "request_id",
        "tenant",
        F.col("request_id").alias("arrival"),
        "topic",
        F.timestamp_millis(F.unix_millis("received_at")).alias("timestamp"),
        F.encode(F.col("id"), "UTF-8").alias("key"),
        encode_value(latest_schema_ids(registry), event_body()).alias("value"),
    )
    return decode_auth(records, registry).withColumn("reason", F.coalesce(tenant_reject_reason(), F.col("reason")))
