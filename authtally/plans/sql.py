"""DuckDB statements that state what some jobs return, for checking them.

``valid_auth_events.sql`` decodes the auth records in plain SQL (registry-
driven, like the jobs) and defines the shared clock; ``user_versions.sql``
does the same for the user changelog and its validity intervals. The
statements below select from them and run over views named after the tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _prelude() -> str:
    with open(os.path.join(_HERE, "valid_auth_events.sql"), encoding="utf-8") as f:
        return f.read()


VALID_AUTH_EVENTS_SQL = _prelude()

_DAY = "CAST(make_timestamp(event_ms * 1000) AS DATE)"

#: Valid records per (tenant, UTC day), late ones included.
TENANT_DAY_COUNTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       make_timestamp((window_ms + 86400000) * 1000) AS window_end, count(*) AS event_count
FROM clocked GROUP BY tenant_id, window_ms
"""

#: Current counts (accepted records) per (tenant, UTC day), open days included.
CURRENT_WINDOW_COUNTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       make_timestamp((window_ms + 86400000) * 1000) AS window_end, event_count
FROM current_counts
"""

#: Final counts: days the clock after all input has closed.
LIVE_AUTH_COUNTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       make_timestamp((window_ms + 86400000) * 1000) AS window_end, event_count
FROM current_counts, final_clock WHERE window_ms + 86400000 + 300000 <= final_ms
"""

#: Days still open at the end of input.
OPEN_WINDOWS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start, event_count
FROM current_counts, final_clock WHERE window_ms + 86400000 + 300000 > final_ms
"""

#: Current counts inside 40 days of retention.
RETAIN_WINDOWS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start, event_count
FROM current_counts, final_clock WHERE window_ms > final_ms - CAST(40 AS BIGINT) * 86400000
"""

#: Number of final windows and the records they hold.
FINAL_COUNT_METRICS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT count(*) AS windows, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total
FROM current_counts, final_clock WHERE window_ms + 86400000 + 300000 <= final_ms
"""

#: Each valid record late or accepted.
FLAG_LATE_RECORDS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, tenant_id, make_timestamp(window_ms * 1000) AS window_start, is_late FROM flagged
"""

#: Records each (tenant, day) lost to lateness.
LATE_RECORDS_PER_WINDOW_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start, count(*) AS late_count
FROM flagged WHERE is_late GROUP BY tenant_id, window_ms
"""

#: First arrival at which the clock closed each populated day.
WINDOW_CLOSE_POINTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT make_timestamp(w.window_ms * 1000) AS window_start,
       (SELECT min(c.arrival) FROM clocked c WHERE c.clock_ms >= w.window_ms + 86400000 + 300000) AS close_arrival
FROM (SELECT DISTINCT window_ms FROM clocked) w
"""

#: Valid records per tenant, UTC day and status.
STATUS_COUNTS_PER_TENANT_DAY_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id, {_DAY} AS day, status, count(*) AS records FROM clocked GROUP BY ALL
"""

#: Valid records per tenant, UTC day and topic.
AUTH_METHOD_COUNTS_PER_TENANT_DAY_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id, {_DAY} AS day, topic, count(*) AS records FROM clocked GROUP BY ALL
"""

#: Valid records per user and UTC day.
USER_DAY_COUNTS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT user_id, {_DAY} AS day, count(*) AS records FROM clocked GROUP BY ALL
"""

#: First and last event time and volume per tenant.
TENANT_ACTIVITY_SPAN_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(min(event_ms) * 1000) AS first_event,
       make_timestamp(max(event_ms) * 1000) AS last_event, count(*) AS records
FROM clocked GROUP BY tenant_id
"""

#: The ten tenants with most valid records, ties by code point.
TOP_TENANTS_BY_VOLUME_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY records DESC, encode(tenant_id)) AS INTEGER) AS rank, tenant_id, records
FROM (SELECT tenant_id, count(*) AS records FROM clocked GROUP BY tenant_id)
QUALIFY rank <= 10
"""

#: Valid records per tenant in one-hour windows.
HOURLY_TENANT_COUNTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(h * 1000) AS window_start, make_timestamp((h + 3600000) * 1000) AS window_end,
       count(*) AS records
FROM (SELECT tenant_id, CAST(floor(event_ms / 3600000) AS BIGINT) * 3600000 AS h FROM clocked)
GROUP BY tenant_id, h
"""

_BRANCH = (
    "CASE WHEN lower(tenant_id) = 'acme' THEN 'internal' "
    "WHEN lower(tenant_id) <> 'partner' THEN 'hds' ELSE 'none' END"
)

#: Routed valid records per UTC day and branch, unrouted as none.
BRANCH_VOLUME_PER_DAY_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT {_DAY} AS day, {_BRANCH} AS branch, count(*) AS records FROM clocked GROUP BY ALL
"""

#: Tenants whose records no branch takes.
UNROUTED_TENANTS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id, count(*) AS records FROM clocked WHERE {_BRANCH} = 'none' GROUP BY tenant_id
"""

#: Event ids carried by two or more decodable records.
RESENT_EVENTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT id, count(*) AS copies, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM valid_auth_events GROUP BY id HAVING count(*) >= 2
"""

#: Each valid record's UTC-day window.
ASSIGN_DAY_WINDOWS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, make_timestamp(event_ms * 1000) AS event_time, make_timestamp(window_ms * 1000) AS window_start,
       make_timestamp((window_ms + 86400000) * 1000) AS window_end
FROM clocked
"""

#: Running count of its window after each accepted record.
COUNT_UPDATES_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       count(*) OVER (PARTITION BY tenant_id, window_ms ORDER BY arrival
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_count
FROM flagged WHERE NOT is_late
"""

#: Records accepted only thanks to the grace period.
GRACE_SAVED_RECORDS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, tenant_id, make_timestamp(window_ms * 1000) AS window_start
FROM clocked WHERE window_ms + 86400000 <= clock_ms AND clock_ms < window_ms + 86400000 + 300000
"""

#: Accepted and late records for several grace periods.
GRACE_SENSITIVITY_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT CAST(g AS INTEGER) AS grace_minutes,
       CAST(sum(CASE WHEN window_ms + 86400000 + g * 60000 <= clock_ms THEN 0 ELSE 1 END) AS BIGINT) AS accepted,
       CAST(sum(CASE WHEN window_ms + 86400000 + g * 60000 <= clock_ms THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM clocked, (VALUES (0), (5), (60), (360), (1440)) AS grace(g)
GROUP BY g
"""

#: How far records trail the clock, in fixed buckets.
LAG_HISTOGRAM_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT b.bucket, count(c.lag) AS records
FROM (VALUES ('<1s', 0, 1000), ('1s-1m', 1000, 60000), ('1m-5m', 60000, 300000),
             ('5m-1h', 300000, 3600000), ('1h-1d', 3600000, 86400000), ('>=1d', 86400000, 9223372036854775807))
     AS b(bucket, lo, hi)
LEFT JOIN (SELECT clock_ms - event_ms AS lag FROM clocked) c ON c.lag >= b.lo AND c.lag < b.hi
GROUP BY b.bucket
"""

#: Decodable records of tenant Acme, compared without regard to case.
FILTER_TENANT_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, tenant_id FROM valid_auth_events WHERE lower(tenant_id) = 'acme'
"""

#: Valid records routed as the branch predicates are written.
ROUTE_AUTH_EVENTS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT arrival, topic, "offset", tenant_id, {_BRANCH} AS branch FROM clocked WHERE {_BRANCH} <> 'none'
"""

#: Valid records routed as the output names suggest.
ROUTE_AUTH_EVENTS_INTENDED_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, tenant_id, CASE WHEN lower(tenant_id) = 'acme' THEN 'internal' ELSE 'hds' END AS branch
FROM clocked WHERE lower(tenant_id) IN ('acme', 'partner')
"""

_RETAINED = "current_counts, final_clock WHERE window_ms > final_ms - CAST(40 AS BIGINT) * 86400000"

#: Acme's retained windows between 2025-03-01 00:00:00 and 2025-04-30 23:59:59.
FETCH_TENANT_WINDOWS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT make_timestamp(window_ms * 1000) AS window_start, event_count
FROM {_RETAINED} AND tenant_id = 'Acme'
  AND make_timestamp(window_ms * 1000) BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-04-30 23:59:59'
"""

#: All tenants' retained windows from 2025-04-23 12:00 to 2025-04-30 23:59:59, labelled.
TRAILING_DAYS_ALL_TENANTS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       strftime(make_timestamp(window_ms * 1000), '%Y-%m-%d') AS label, event_count
FROM {_RETAINED}
  AND make_timestamp(window_ms * 1000) BETWEEN TIMESTAMP '2025-04-23 12:00:00' AND TIMESTAMP '2025-04-30 23:59:59'
"""

#: Per tenant, totals of the last 1, 7 and 30 days up to the final clock's day.
ROLLING_DAY_TOTALS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id,
       CAST(sum(CASE WHEN age < 1 THEN event_count ELSE 0 END) AS BIGINT) AS total_1d,
       CAST(sum(CASE WHEN age < 7 THEN event_count ELSE 0 END) AS BIGINT) AS total_7d,
       CAST(sum(CASE WHEN age < 30 THEN event_count ELSE 0 END) AS BIGINT) AS total_30d
FROM (SELECT tenant_id, event_count,
             (CAST(floor(final_ms / 86400000) AS BIGINT) * 86400000 - window_ms) // 86400000 AS age
      FROM {_RETAINED})
WHERE age >= 0 AND age < 30
GROUP BY tenant_id
"""


def _user_prelude() -> str:
    with open(os.path.join(_HERE, "user_versions.sql"), encoding="utf-8") as f:
        return f.read()


USER_VERSIONS_SQL = _user_prelude()

#: Auth events and user versions in one statement (the user CTEs follow the auth ones).
_EVENTS_AND_USERS = VALID_AUTH_EVENTS_SQL + ",\n" + USER_VERSIONS_SQL.split("WITH ", 1)[1]

#: The user table: latest version per key unless it deletes.
CURRENT_USERS_SQL = USER_VERSIONS_SQL + """
SELECT user_id, name, last_name, tenant_id FROM latest WHERE NOT deleted
"""

#: Typed user versions, tombstones as deletions.
DECODE_USER_RECORDS_SQL = USER_VERSIONS_SQL + """
SELECT "offset", user_id, timezone('UTC', "timestamp") AS "timestamp", deleted, schema_id, name, last_name,
       tenant_id, department
FROM user_versions
"""

#: Each live version with the time it took effect and the time it was replaced.
USER_VALIDITY_INTERVALS_SQL = USER_VERSIONS_SQL + """
SELECT user_id, "offset", timezone('UTC', "timestamp") AS valid_from, make_timestamp(valid_to_ms * 1000) AS valid_to,
       name, last_name
FROM intervals WHERE NOT deleted
"""


#: Events joined to the user version in force at event time (live versions only).
ENRICH_AUTH_EVENTS_SQL = _EVENTS_AND_USERS + """
SELECT e.arrival, e.id, e.user_id, i.name, i.last_name
FROM clocked e JOIN intervals i
  ON e.user_id = i.user_id AND i.ts_ms <= e.event_ms AND (i.valid_to_ms IS NULL OR e.event_ms < i.valid_to_ms)
WHERE NOT i.deleted
"""

#: Events whose user's version in force at event time is a deletion.
DELETED_USER_ACTIVITY_SQL = _EVENTS_AND_USERS + """
SELECT e.arrival, e.user_id, make_timestamp(e.event_ms * 1000) AS event_time,
       timezone('UTC', i."timestamp") AS deleted_at
FROM clocked e JOIN intervals i
  ON e.user_id = i.user_id AND i.ts_ms <= e.event_ms AND (i.valid_to_ms IS NULL OR e.event_ms < i.valid_to_ms)
WHERE i.deleted
"""

#: Per tenant and UTC day, events without a live user at event time.
ENRICHMENT_MISSES_SQL = _EVENTS_AND_USERS + f"""
SELECT e.tenant_id, CAST(make_timestamp(e.event_ms * 1000) AS DATE) AS day, count(*) AS misses
FROM clocked e
WHERE NOT EXISTS (
    SELECT 1 FROM intervals i
    WHERE i.user_id = e.user_id AND NOT i.deleted AND i.ts_ms <= e.event_ms
      AND (i.valid_to_ms IS NULL OR e.event_ms < i.valid_to_ms))
GROUP BY ALL
"""

#: Events joined to the final state of the user table.
ENRICH_SNAPSHOT_SQL = _EVENTS_AND_USERS + """
SELECT e.arrival, e.id, e.user_id, l.name, l.last_name
FROM clocked e JOIN latest l ON e.user_id = l.user_id
WHERE NOT l.deleted
"""

_REASONS = VALID_AUTH_EVENTS_SQL + """,
reasons AS (
    SELECT h.arrival, h.topic, h."offset", h.sid,
           CASE WHEN h.value IS NULL THEN 'null_value'
                WHEN NOT h.hdr THEN 'bad_header'
                WHEN NOT EXISTS (SELECT 1 FROM registered r WHERE r.subject = h.topic || '-value' AND r.schema_id = h.sid)
                     THEN 'unknown_schema'
                WHEN h.body IS NULL OR NOT json_valid(h.body) OR json_type(h.body) <> 'OBJECT' THEN 'malformed_json'
                WHEN v.arrival IS NULL THEN 'nonconforming'
                WHEN v.event_ms IS NULL THEN 'bad_event_date'
           END AS reason
    FROM headed h LEFT JOIN valid_auth_events v USING (arrival, topic, "offset")
)
"""

#: Every record the counting job cannot use, with the first reason that applies.
REJECT_QUARANTINE_SQL = _REASONS + """
SELECT arrival, topic, "offset", reason FROM reasons WHERE reason IS NOT NULL
"""

#: Per topic and header schema id: records and how many decode.
SCHEMA_VERSION_MIX_SQL = _REASONS + """
SELECT topic, CASE WHEN reason IN ('null_value', 'bad_header') THEN NULL ELSE sid END AS schema_id,
       count(*) AS records,
       CAST(sum(CASE WHEN reason IS NULL OR reason = 'bad_event_date' THEN 1 ELSE 0 END) AS BIGINT) AS valid
FROM reasons GROUP BY ALL
"""

#: Event time of each record that decodes, or a rejection.
EXTRACT_EVENT_TIME_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT v.arrival, CASE WHEN d.time_from_text THEN 'eventDate' ELSE 'timestamp' END AS source,
       make_timestamp(v.event_ms * 1000) AS event_time, v.event_ms IS NULL AS rejected
FROM valid_auth_events v JOIN decoded d USING (arrival, topic, "offset")
"""

#: Log compaction of the user changelog: the last record per key.
COMPACT_USER_CHANGELOG_SQL = USER_VERSIONS_SQL + """
SELECT decode("key") AS user_id, "offset", timezone('UTC', "timestamp") AS "timestamp", value IS NULL AS deleted
FROM u_records QUALIFY row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC) = 1
"""

#: Records that decode, typed (eventDate text not checked).
DECODE_AUTH_RECORDS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, topic, "offset", sid AS schema_id, id, event_date, user_id, tenant_id,
       json_extract_string(body, '$.eventType') AS event_type, status,
       json_extract_string(body, '$.clientIp') AS client_ip
FROM decoded
"""

#: The streamed decode: the same records, fewer columns.
STREAM_DECODE_AUTH_RECORDS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, topic, "offset", sid AS schema_id, id, event_date, tenant_id, status FROM decoded
"""

#: The streamed current counts: retained windows with their end.
STREAM_CURRENT_COUNTS_UPSERT_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       make_timestamp((window_ms + 86400000) * 1000) AS window_end, event_count
FROM {_RETAINED}
"""

#: Late records sent to the side output.
STREAM_LATE_RECORDS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT arrival, tenant_id, make_timestamp(event_ms * 1000) AS event_time, make_timestamp(window_ms * 1000) AS window_start
FROM flagged WHERE is_late
"""

#: The streamed routing.
STREAM_ROUTE_AUTH_EVENTS_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT arrival, tenant_id, {_BRANCH} AS branch FROM clocked WHERE {_BRANCH} <> 'none'
"""

#: Records past the default saved positions (highest offset per topic at the lower median arrival).
REPLAY_FROM_OFFSETS_SQL = """
WITH records AS (SELECT DISTINCT arrival, topic, "partition", "offset" FROM auth_records),
arrivals AS (SELECT DISTINCT arrival FROM records),
median AS (
    SELECT arrival AS m FROM arrivals
    QUALIFY row_number() OVER (ORDER BY arrival) = (SELECT (count(*) + 1) // 2 FROM arrivals)
),
committed AS (
    SELECT topic, max("offset") AS committed_offset FROM records, median WHERE arrival <= m GROUP BY topic
)
SELECT r.arrival, r.topic, r."partition", r."offset"
FROM records r LEFT JOIN committed c USING (topic)
WHERE c.committed_offset IS NULL OR r."offset" > c.committed_offset
"""

#: Share of failed authentications per tenant and UTC day.
FAILURE_RATE_PER_TENANT_DAY_SQL = VALID_AUTH_EVENTS_SQL + f"""
SELECT tenant_id, {_DAY} AS day, count(*) AS records,
       CAST(sum(CASE WHEN lower(status) = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failures,
       sum(CASE WHEN lower(status) = 'failure' THEN 1 ELSE 0 END) / count(*) AS failure_rate
FROM clocked GROUP BY ALL
"""

#: Users seen for the first time per tenant and UTC day.
NEW_USERS_PER_TENANT_DAY_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, CAST(make_timestamp(first_ms * 1000) AS DATE) AS day, count(*) AS new_users
FROM (SELECT tenant_id, user_id, min(event_ms) AS first_ms FROM clocked GROUP BY tenant_id, user_id)
GROUP BY ALL
"""

#: Bodies conformed to the newest schema of ldap_auth_topic-value, with the first failing field's reason.
CONFORM_EVENT_JSON_SQL = """
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", arrival, value FROM auth_records
    WHERE value IS NOT NULL AND octet_length(value) >= 5
),
newest AS (
    SELECT schema FROM (SELECT DISTINCT subject, version, schema FROM schema_versions)
    WHERE subject = 'ldap_auth_topic-value' ORDER BY version DESC LIMIT 1
),
fields AS (
    SELECT i AS pos, json_extract_string(f, '$.name') AS name,
           CASE WHEN json_type(f, '$.type') = 'ARRAY' THEN CAST(json_extract(f, '$.type') AS VARCHAR[])
                ELSE [json_extract_string(f, '$.type')] END AS types,
           json_exists(f, '$.default') AS has_default,
           json_extract_string(f, '$.default') AS default_text
    FROM (SELECT i, json_extract(schema, '$.fields[' || i || ']') AS f
          FROM newest, range(CAST(json_array_length(schema, '$.fields') AS BIGINT)) AS r(i))
),
bodies AS (
    SELECT arrival, try(decode(unhex(substr(hex(value), 11)))) AS body FROM records
),
objects AS (
    SELECT * FROM bodies WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
failures AS (
    SELECT o.arrival, f.pos,
           CASE WHEN json_type(o.body, '$."' || f.name || '"') IS NULL THEN (CASE WHEN f.has_default THEN NULL ELSE 'missing' END)
                WHEN json_type(o.body, '$."' || f.name || '"') = 'NULL' THEN (CASE WHEN list_contains(f.types, 'null') THEN NULL ELSE 'null' END)
                WHEN json_type(o.body, '$."' || f.name || '"') = 'VARCHAR' AND list_contains(f.types, 'string') THEN NULL
                WHEN (json_type(o.body, '$."' || f.name || '"') = 'BIGINT'
                      OR (json_type(o.body, '$."' || f.name || '"') = 'UBIGINT'
                          AND CAST(json_extract(o.body, '$."' || f.name || '"') AS UBIGINT) <= 9223372036854775807))
                     AND (list_contains(f.types, 'long') OR list_contains(f.types, 'int')) THEN NULL
                ELSE 'wrong_type' END AS why
    FROM objects o, fields f
),
firsts AS (
    SELECT arrival, arg_min(why, pos) AS why FROM failures WHERE why IS NOT NULL GROUP BY arrival
),
value_of AS (
    SELECT o.arrival, f.name,
           CASE WHEN json_type(o.body, '$."' || f.name || '"') IS NULL THEN f.default_text
                ELSE json_extract_string(o.body, '$."' || f.name || '"') END AS v
    FROM objects o, fields f
)
SELECT b.arrival,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'id' THEN v.v END) AS id,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'eventDate' THEN v.v END) AS event_date,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'userId' THEN v.v END) AS user_id,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'tenantId' THEN v.v END) AS tenant_id,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'eventType' THEN v.v END) AS event_type,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'status' THEN v.v END) AS status,
       max(CASE WHEN r.why IS NULL AND o.arrival IS NOT NULL AND v.name = 'clientIp' THEN v.v END) AS client_ip,
       CASE WHEN o.arrival IS NULL THEN 'malformed' ELSE max(r.why) END AS reject_reason
FROM bodies b
LEFT JOIN objects o USING (arrival)
LEFT JOIN firsts r USING (arrival)
LEFT JOIN value_of v ON v.arrival = b.arrival
GROUP BY b.arrival, o.arrival
"""

#: Report requests answered from the retained current counts, with the day map, total and JSON text.
TENANT_DAY_REPORT_SQL = VALID_AUTH_EVENTS_SQL + f""",
retained AS (SELECT tenant_id, window_ms, event_count FROM {_RETAINED}),
requests AS (
    SELECT request_id, tenant, epoch_us(asked_at) // 1000 - days * 86400000 AS lo_ms,
           (epoch_us(asked_at) // 1000) - (epoch_us(asked_at) // 1000) % 86400000 + 86399000 AS hi_ms
    FROM report_requests WHERE tenant IS NOT NULL AND days IS NOT NULL
),
picked AS (
    SELECT q.request_id, q.tenant, r.window_ms, r.event_count,
           strftime(make_timestamp(r.window_ms * 1000), '%Y-%m-%d') AS label
    FROM requests q LEFT JOIN retained r
      ON r.tenant_id = q.tenant AND r.window_ms >= q.lo_ms AND r.window_ms <= q.hi_ms
)
SELECT request_id, tenant,
       coalesce(map_from_entries(list({{'k': label, 'v': event_count}} ORDER BY label) FILTER (WHERE label IS NOT NULL)), MAP {{}}) AS days,
       CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total,
       '{{' || coalesce(string_agg(to_json(label) || ':' || event_count, ',' ORDER BY label) || ',', '')
           || '"tenant":' || to_json(tenant) || ',"Total number of events":' || CAST(coalesce(sum(event_count), 0) AS BIGINT) || '}}'
           AS report_json
FROM picked GROUP BY request_id, tenant
"""

#: Final counts in the result topic's binary layout.
ENCODE_FINAL_COUNTS_SQL = VALID_AUTH_EVENTS_SQL + """
SELECT tenant_id, make_timestamp(window_ms * 1000) AS window_start,
       encode(tenant_id) || unhex(printf('%016x', window_ms)) AS "key",
       unhex(printf('%016x', event_count)) AS value
FROM current_counts, final_clock WHERE window_ms + 86400000 + 300000 <= final_ms
"""

#: Both auth topics merged from the earliest record, copies once.
MERGE_AUTH_TOPICS_SQL = """
SELECT DISTINCT arrival, topic, "offset", decode("key") AS key_text, timezone('UTC', "timestamp") AS "timestamp", value
FROM auth_records WHERE topic IN ('ldap_auth_topic', 'kerberos_auth_topic')
"""
