"""Decoding jobs: typed events from mixed-version topics, rejects, schemas, JSON rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.functions import conform as cf, wire
from authtally.functions.wire import body_text_sql, encode_value
from authtally.operators import sinks
from authtally.operators.bodies import Members
from authtally.operators.copies import without_copies
from authtally.operators.decode import NULL_VALUE, decode_values, registered_sql
from authtally.plans.common import auth_inputs
from authtally.session import apply_recommended_conf, job_dir
from authtally.sources import tables
from authtally.sources.registry import latest_schemas as latest_of, load_registry, value_subject
from authtally.sources.topics import AUTH_TOPICS, LDAP_TOPIC, RECORD_ID, USER_TOPIC, distinct_records, key_text

DECODED_COLUMNS = [
    "arrival",
    "topic",
    "offset",
    "schema_id",
    "id",
    "event_date",
    "user_id",
    "tenant_id",
    "event_type",
    "status",
    "client_ip",
]


def decode_auth_records(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """One typed row per record that decodes; the others are written to a quarantine with a reason.

    eventDate text is not checked here, so records with a bad eventDate
    still decode.
    """
    inp = auth_inputs(spark, base)
    decoded = inp.decoded()
    rejects = distinct_records(
        decoded.where(F.col("reason").isNotNull() & (F.col("reason") != "bad_event_date")).select(
            *RECORD_ID, "arrival", "reason"
        )
    )
    sinks.write_table(rejects, quarantine_path or job_dir(spark, "decode_auth_records") + "/quarantine")
    return inp.decodable(DECODED_COLUMNS).select(*DECODED_COLUMNS)


def reject_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every record the counting job cannot use, with the first reason that applies."""
    inp = auth_inputs(spark, base, need=[])
    decoded = inp.decoded().where(F.col("reason").isNotNull())
    return distinct_records(decoded.select(*RECORD_ID, "arrival", "reason")).select(
        "arrival", "topic", "offset", "reason"
    )


def merge_auth_topics(spark: SparkSession, base: str) -> DataFrame:
    """Both auth topics read from the earliest record, merged; undecodable records included.

    The two topics are one scan with a pushed-down topic filter, not two
    scans and a union; no order between the topics is implied.
    """
    records = tables.auth_records(spark, base).where(F.col("topic").isin(*AUTH_TOPICS))
    return without_copies(records).select(
        "arrival", "topic", "offset", key_text("key").alias("key_text"), "timestamp", "value"
    )


def schema_version_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and header schema id: how many records, and how many decode."""
    inp = auth_inputs(spark, base, need=["schema_id"])
    decoded = inp.distinct_decoded(["reason", "schema_id"])
    ok = F.col("reason").isNull() | (F.col("reason") == "bad_event_date")
    return decoded.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("valid")
    )


def extract_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time of each record that decodes, chosen by its schema, or a rejection."""
    inp = auth_inputs(spark, base, need=["time_source", "event_time"])
    rows = inp.decodable(["arrival", "time_source", "event_time", "reason"])
    return rows.select(
        "arrival",
        F.col("time_source").alias("source"),
        "event_time",
        F.coalesce(F.col("reason") == "bad_event_date", F.lit(False)).alias("rejected"),
    )


#: DuckDB statement of latest_schemas over the schema_versions table.
LATEST_SCHEMAS_SQL = """
SELECT subject, version, schema_id, schema
FROM (SELECT DISTINCT subject, version, schema_id, schema FROM schema_versions)
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1
"""

#: DuckDB statement of schema_event_time_source over the schema_versions table.
SCHEMA_EVENT_TIME_SOURCE_SQL = """
SELECT subject, version, schema_id,
       CASE WHEN len(list_filter(
                CAST(json_extract(schema, '$.fields') AS JSON[]),
                lambda f: json_extract_string(f, '$.name') = 'eventDate'
                     AND json_type(f, '$.type') = 'VARCHAR'
                     AND json_extract_string(f, '$.type') = 'string')) > 0
            THEN 'eventDate' ELSE 'timestamp' END AS source
FROM (SELECT DISTINCT subject, version, schema_id, schema FROM schema_versions)
"""


def latest_schemas(spark: SparkSession, base: str) -> DataFrame:
    """The highest version of each registry subject."""
    return latest_of(tables.schema_versions(spark, base).dropDuplicates(["subject", "version"]))


def schema_event_time_source(spark: SparkSession, base: str) -> DataFrame:
    """For every schema version: is event time the eventDate field (plain string) or the record timestamp?"""
    versions = tables.schema_versions(spark, base).dropDuplicates(["subject", "version"])
    from_field = (
        "exists(CAST(variant_get(parse_json(schema), '$.fields') AS ARRAY<VARIANT>), f -> "
        "variant_get(f, '$.name', 'string') = 'eventDate' "
        "AND schema_of_variant(variant_get(f, '$.type')) = 'STRING' "
        "AND variant_get(f, '$.type', 'string') = 'string')"
    )
    return versions.selectExpr(
        "subject",
        "version",
        "schema_id",
        f"CASE WHEN coalesce({from_field}, false) THEN 'eventDate' ELSE 'timestamp' END AS source",
    )


CONFORM_OUTPUTS = [
    ("id", "id"),
    ("event_date", "eventDate"),
    ("user_id", "userId"),
    ("tenant_id", "tenantId"),
    ("event_type", "eventType"),
    ("status", "status"),
    ("client_ip", "clientIp"),
]


def conform_event_json(spark: SparkSession, base: str, subject: str = value_subject(LDAP_TOPIC)) -> DataFrame:
    """Conform every body (value of 5 bytes or more) to the newest schema of ``subject``."""
    inp = auth_inputs(spark, base)
    schema = inp.registry.latest(subject)
    records = distinct_records(
        inp.records.select(*RECORD_ID, "arrival", "value").where(F.octet_length("value") >= 5)
    )
    staged = records.selectExpr(
        *RECORD_ID, "arrival", f"{body_text_sql('value')} AS _body",
        f"{schema.schema_id} AS _sid",
    )
    out = cf.conform_frame(staged, "_body", "_sid", {schema.schema_id: schema}, CONFORM_OUTPUTS)
    return out.select("arrival", *[n for n, _ in CONFORM_OUTPUTS], F.col("_reason").alias("reject_reason"))


EMPTY_RECORD_TEXT = "Unable to convert empty record."


def _rendered(spark: SparkSession, base: str) -> DataFrame:
    """Distinct auth records that are empty or decode: arrival, topic, schema_id, reason and their JSON text."""
    apply_recommended_conf(spark)
    registry = load_registry(spark, base)
    members = Members(registry, AUTH_TOPICS)
    records = tables.auth_records(spark, base).select("arrival", *RECORD_ID, "value")
    decoded = decode_values(records, registry, [], AUTH_TOPICS, json_outputs=members.outputs)
    kept = decoded.where(F.col("reason").isNull() | (F.col("reason") == NULL_VALUE))
    body = F.when(F.col("reason").isNull(), F.expr(members.own_body()))
    return distinct_records(kept.select("arrival", *RECORD_ID, "schema_id", "reason", body.alias("json")))


def render_records_json(spark: SparkSession, base: str) -> DataFrame:
    """Records rendered back to JSON text with every field of their schema; a null value gives a fixed message."""
    return _rendered(spark, base).select("arrival", F.coalesce("json", F.lit(EMPTY_RECORD_TEXT)).alias("json"))


def encode_auth_records(spark: SparkSession, base: str, schema_id: int = 41, topic: str = LDAP_TOPIC) -> DataFrame:
    """Wire values for records of ``topic`` that decode with ``schema_id``: the inverse of decoding."""
    rows = _rendered(spark, base).where((F.col("topic") == topic) & (F.col("schema_id") == schema_id) & F.col("reason").isNull())
    return rows.select("arrival", encode_value(F.lit(schema_id), "json").alias("value"))


def default_committed_offsets(records: DataFrame) -> DataFrame:
    """Positions saved halfway: per topic, the highest offset at or before the lower median arrival."""
    from authtally.operators.ranks import kth_smallest

    arrivals = records.select("arrival").distinct()
    n = arrivals.count()
    median = kth_smallest(arrivals, "arrival", (n + 1) // 2) if n else None
    if median is None:
        return records.sparkSession.createDataFrame([], "topic string, partition int, committed_offset bigint")
    upto = records.where(F.col("arrival") <= F.lit(median))
    per_topic = upto.groupBy("topic").agg(F.max("offset").alias("committed_offset"))
    partitions = records.select("topic", "partition").distinct()
    return partitions.join(per_topic, "topic", "inner").select("topic", "partition", "committed_offset")


def replay_from_offsets(
    spark: SparkSession, base: str, committed: DataFrame | None = None, out_path: str | None = None
) -> DataFrame:
    """Records past the saved position of their topic partition; new positions are saved after the output.

    ``committed`` holds topic, partition, committed_offset; a partition
    without one is read from its earliest record. The records are written
    first, then the highest offset written per topic partition is saved as
    the next position, so a failure in between replays rather than skips.
    """
    from authtally.sources.topics import after_offsets

    records = without_copies(tables.auth_records(spark, base).select("arrival", *RECORD_ID, "timestamp", "key", "value"))
    positions = committed if committed is not None else default_committed_offsets(records)
    pending = after_offsets(records, positions)
    out = out_path or job_dir(spark, "replay_from_offsets")
    sinks.write_table(pending, f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    saved = written.groupBy("topic", "partition").agg(F.max("offset").alias("committed_offset"))
    sinks.write_table(saved, f"{out}/positions")
    return written.select("arrival", "topic", "partition", "offset")


#: SQL: the JSON type of a parsed value, by the name of its VARIANT type.
_JSON_TYPE = """CASE WHEN t = 'STRING' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'VOID' THEN 'null'
    WHEN t LIKE 'OBJECT%' THEN 'object' WHEN t LIKE 'ARRAY%' THEN 'array' ELSE 'number' END"""


def undeclared_fields(spark: SparkSession, base: str) -> DataFrame:
    """Members that clients send but the record's own schema does not declare, so that decoding drops them.

    Covers both auth topics and the user changelog: every JSON object under a registered schema, whether it conforms
    or not. One row per topic, schema, member name and JSON type, with the number of records and when the first and
    the last were sent. Only top-level members are looked at, and names are compared exactly.
    """
    apply_recommended_conf(spark)
    registry = load_registry(spark, base)
    topics = (*AUTH_TOPICS, USER_TOPIC)
    columns = [*RECORD_ID, "timestamp", "value"]
    records = tables.auth_records(spark, base).select(*columns).unionByName(tables.user_records(spark, base).select(*columns))
    declared = " ".join(
        f"WHEN {i} THEN array({', '.join(cf.sql_str(f.name) for f in registry.schemas[i].fields)})"
        for i in sorted({i for topic in topics for i in registry.ids_of(value_subject(topic))})
    )
    bodies = (
        records.where(wire.has_header_sql()).selectExpr(*columns, f"{wire.schema_id_sql()} AS schema_id")
        .where(registered_sql(registry, "topic", "schema_id", topics))
        .selectExpr(*RECORD_ID, "timestamp", "schema_id", f"{cf.parse_sql(wire.body_text_sql())} AS _all")
        .where(cf.WHOLE_SQL).selectExpr(*RECORD_ID, "timestamp", "schema_id", "try_variant_get(_all, '$[0]', 'map<string, variant>') AS members")
    )
    members = bodies.selectExpr(*RECORD_ID, "timestamp", "schema_id", "explode(members) AS (field, member)")
    if declared:
        members = members.where(f"NOT array_contains(CASE schema_id {declared} END, field)")
    # Copies of a record are removed only now, when few and narrow rows are left.
    found = members.selectExpr(*RECORD_ID, "timestamp", "schema_id", "field", "schema_of_variant(member) AS t").distinct()
    return found.selectExpr("topic", "schema_id", "field", f"{_JSON_TYPE} AS json_type", "timestamp").groupBy("topic", "schema_id", "field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent")
    )
