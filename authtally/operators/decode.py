"""Decoding of topic records whose values mix schema versions.

Each value names its schema by id. A record decodes when the id is registered
under the subject of the record's topic (``<topic>-value``) and the JSON body
conforms to that schema. The decoder is a single projection: header parsing,
one JSON parse per row and a CASE over the registered schema ids, so a scan
of many versions is still one pass with no union and no shuffle.

Records that do not decode keep one reason, the first that applies:

``null_value``, ``bad_header``, ``unknown_schema``, ``malformed_json``,
``nonconforming`` and, for auth events, ``bad_event_date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtally.functions import conform as cf
from authtally.functions import eventtime as et
from authtally.functions import wire
from authtally.sources.registry import Registry, value_subject
from authtally.sources.topics import AUTH_TOPICS, USER_TOPIC

NULL_VALUE = "null_value"
BAD_HEADER = "bad_header"
UNKNOWN_SCHEMA = "unknown_schema"
MALFORMED_JSON = "malformed_json"
NONCONFORMING = "nonconforming"
BAD_EVENT_DATE = "bad_event_date"

#: Output columns of an auth event and the schema fields they come from.
AUTH_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "id"),
    ("event_date", "eventDate"),
    ("user_id", "userId"),
    ("tenant_id", "tenantId"),
    ("event_type", "eventType"),
    ("status", "status"),
    ("client_ip", "clientIp"),
)

#: Output columns of a user version and the schema fields they come from.
USER_FIELDS: tuple[tuple[str, str], ...] = (
    ("body_user_id", "userId"),
    ("name", "name"),
    ("last_name", "lastName"),
    ("tenant_id", "tenantId"),
    ("department", "department"),
)

TIME_FIELD = "eventDate"


def registered_sql(registry: Registry, topic: str, schema_id: str, topics: Sequence[str]) -> str:
    """SQL: true when ``schema_id`` is a version of the subject ``<topic>-value``."""
    terms = []
    for name in topics:
        ids = ", ".join(str(i) for i in registry.ids_of(value_subject(name)))
        if ids:
            terms.append(f"({topic} = {cf.sql_str(name)} AND {schema_id} IN ({ids}))")
    return f"coalesce({' OR '.join(terms) or 'false'}, false)"


def decode_values(
    records: DataFrame,
    registry: Registry,
    outputs: Sequence[tuple[str, str]],
    topics: Sequence[str],
    topic_col: str = "topic",
    json_outputs: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Add ``schema_id``, ``reason``, the ``outputs`` text columns and the ``json_outputs`` to ``records``.

    Only schemas registered under the ``topics`` take part, so the rules
    cover just the fields those versions declare; records of other topics
    get ``unknown_schema``. ``reason`` is null for values that decode. Null
    values get ``null_value``; callers treating null as a tombstone check
    ``value`` themselves.
    """
    ids = {i for name in topics for i in registry.ids_of(value_subject(name))}
    schemas = {i: registry.schemas[i] for i in ids}
    staged = records.selectExpr("*", f"{wire.has_header_sql('value')} AS _hdr")
    staged = staged.selectExpr("*", f"CASE WHEN _hdr THEN {wire.schema_id_sql('value')} END AS schema_id")
    staged = staged.selectExpr(
        "*", f"{registered_sql(registry, topic_col, 'schema_id', topics)} AS _registered"
    )
    staged = staged.selectExpr(
        "*",
        f"CASE WHEN _registered THEN {wire.body_text_sql('value')} END AS _body",
    )
    staged = cf.conform_frame(staged, "_body", "schema_id", schemas, outputs, json_outputs)
    reason = (
        f"CASE WHEN value IS NULL THEN '{NULL_VALUE}' WHEN NOT _hdr THEN '{BAD_HEADER}' "
        f"WHEN NOT _registered THEN '{UNKNOWN_SCHEMA}' "
        f"WHEN _reason = '{cf.MALFORMED}' THEN '{MALFORMED_JSON}' "
        f"WHEN _reason IS NOT NULL THEN '{NONCONFORMING}' END"
    )
    # The decoded columns come out of a one-row generator. Filters on them
    # then stay above it instead of being pushed down and inlining the
    # conformance expressions once for every use.
    fields = ", ".join(f"'{name}', {name}" for name, _ in [*outputs, *json_outputs])
    return staged.selectExpr(
        *[f"`{c}`" for c in records.columns],
        "schema_id",
        f"inline(array(named_struct('reason', {reason}, {fields})))",
    )


def time_source_sql(registry: Registry, schema_id: str, time_field: str = TIME_FIELD) -> str:
    """SQL: ``eventDate`` when the row's schema types that field plain string, else ``timestamp``."""
    from_field = [sid for sid, s in registry.schemas.items() if s.time_source(time_field) == time_field]
    ids = ", ".join(str(i) for i in sorted(from_field)) or "NULL"
    return f"CASE WHEN {schema_id} IN ({ids}) THEN '{time_field}' ELSE 'timestamp' END"


def with_event_time(decoded: DataFrame, registry: Registry, time_field: str = TIME_FIELD) -> DataFrame:
    """Add ``time_source``, ``event_ms`` and ``event_time``; bad text sets ``bad_event_date``.

    Only rows that decoded get a time; their reason becomes ``bad_event_date``
    when the schema takes time from the field and its text is not a clean
    epoch millisecond between 0 and 253402300799999.
    """
    text_ms = et.event_ms_from_text_sql("event_date")
    out = decoded.selectExpr(
        "*", f"CASE WHEN reason IS NULL THEN {time_source_sql(registry, 'schema_id', time_field)} END AS time_source"
    )
    out = out.selectExpr(
        "*",
        f"CASE WHEN time_source = '{time_field}' THEN {text_ms} "
        "WHEN time_source = 'timestamp' THEN unix_millis(timestamp) END AS event_ms",
    )
    cols = [c for c in out.columns if c != "reason"]
    return out.selectExpr(
        *[f"`{c}`" for c in cols],
        f"CASE WHEN reason IS NULL AND event_ms IS NULL THEN '{BAD_EVENT_DATE}' ELSE reason END AS reason",
        "timestamp_millis(event_ms) AS event_time",
    )


def decode_auth(records: DataFrame, registry: Registry, json_outputs: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Decode auth topic records and give each its event time.

    Adds schema_id, reason, id, event_date, user_id, tenant_id, event_type,
    status, client_ip, time_source, event_ms and event_time. Rows with a null
    ``reason`` are the valid events. ``json_outputs`` adds fields as JSON text.
    """
    return with_event_time(decode_values(records, registry, AUTH_FIELDS, AUTH_TOPICS, json_outputs=json_outputs), registry)


def decode_users(records: DataFrame, registry: Registry) -> DataFrame:
    """Decode user changelog records; a null value is a deletion, not an error.

    Adds schema_id, reason, deleted and the body columns of USER_FIELDS.
    ``reason`` is null for deletions and for values that decode.
    """
    out = decode_values(records, registry, USER_FIELDS, (USER_TOPIC,))
    deleted = F.col("value").isNull()
    return out.withColumns(
        {"deleted": deleted, "reason": F.when(~deleted, F.col("reason"))}
    )
