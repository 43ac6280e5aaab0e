-- DuckDB statement of the decodable auth records, for checking the Spark jobs.
-- Views expected: auth_records, schema_versions. The CTE valid_auth_events has
-- one row per distinct record whose value decodes and conforms to a schema
-- registered under <topic>-value; event_ms is null when the schema takes
-- time from an eventDate text that is not a clean epoch millisecond.
WITH records AS (
    SELECT DISTINCT arrival, topic, "partition", "offset", "timestamp", value FROM auth_records
),
registered AS (
    SELECT DISTINCT subject, schema_id, schema FROM schema_versions
),
fields AS (
    SELECT DISTINCT schema_id, i AS pos,
           json_extract_string(f, '$.name') AS name,
           json_type(f, '$.type') = 'ARRAY' AS is_union,
           CASE WHEN json_type(f, '$.type') = 'ARRAY'
                THEN CAST(json_extract(f, '$.type') AS VARCHAR[])
                ELSE [json_extract_string(f, '$.type')] END AS types,
           json_exists(f, '$.default') AS has_default
    FROM (SELECT schema_id, i, json_extract(schema, '$.fields[' || i || ']') AS f
          FROM registered, range(CAST(json_array_length(schema, '$.fields') AS BIGINT)) AS r(i))
),
headed AS (
    SELECT *,
           value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' AS hdr,
           CASE WHEN value IS NOT NULL AND octet_length(value) >= 5
                THEN CAST(('0x' || substr(hex(value), 3, 8))::BIGINT
                          - CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER)
           END AS sid,
           try(decode(unhex(substr(hex(value), 11)))) AS body
    FROM records
),
candidates AS (
    SELECT h.* FROM headed h
    WHERE h.hdr AND EXISTS (SELECT 1 FROM registered r WHERE r.subject = h.topic || '-value' AND r.schema_id = h.sid)
      AND h.body IS NOT NULL AND json_valid(h.body) AND json_type(h.body) = 'OBJECT'
),
checks AS (
    SELECT c.arrival, c.topic, c."offset",
           bool_and(CASE
               WHEN json_type(c.body, '$."' || f.name || '"') IS NULL THEN f.has_default
               WHEN json_type(c.body, '$."' || f.name || '"') = 'NULL' THEN list_contains(f.types, 'null')
               WHEN json_type(c.body, '$."' || f.name || '"') = 'VARCHAR' THEN list_contains(f.types, 'string')
               WHEN json_type(c.body, '$."' || f.name || '"') = 'BIGINT'
                    OR (json_type(c.body, '$."' || f.name || '"') = 'UBIGINT'
                        AND CAST(json_extract(c.body, '$."' || f.name || '"') AS UBIGINT) <= 9223372036854775807)
                    THEN list_contains(f.types, 'long') OR list_contains(f.types, 'int')
               ELSE false END) AS conforms
    FROM candidates c JOIN fields f ON f.schema_id = c.sid
    GROUP BY c.arrival, c.topic, c."offset"
),
decoded AS (
    SELECT c.*,
           json_extract_string(c.body, '$.id') AS id,
           json_extract_string(c.body, '$.eventDate') AS event_date,
           json_extract_string(c.body, '$.userId') AS user_id,
           json_extract_string(c.body, '$.tenantId') AS tenant_id,
           coalesce(json_extract_string(c.body, '$.status'), 'Success') AS status,
           EXISTS (SELECT 1 FROM fields f WHERE f.schema_id = c.sid AND f.name = 'eventDate'
                   AND NOT f.is_union AND f.types = ['string']) AS time_from_text
    FROM candidates c JOIN checks k USING (arrival, topic, "offset")
    WHERE k.conforms
),
valid_auth_events AS (
    SELECT arrival, topic, "offset", id, user_id, tenant_id, status,
           CASE WHEN time_from_text
                THEN CASE WHEN regexp_full_match(event_date, '[+-]?[0-9]+')
                               AND TRY_CAST(event_date AS BIGINT) BETWEEN 0 AND 253402300799999
                          THEN TRY_CAST(event_date AS BIGINT) END
                ELSE epoch_us("timestamp") // 1000 END AS event_ms
    FROM decoded
)
,
clocked AS (
    SELECT *,
           max(event_ms) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ms,
           CAST(floor(event_ms / 86400000) AS BIGINT) * 86400000 AS window_ms
    FROM valid_auth_events WHERE event_ms IS NOT NULL
),
flagged AS (
    SELECT *, window_ms + 86400000 + 300000 <= clock_ms AS is_late FROM clocked
),
current_counts AS (
    SELECT tenant_id, window_ms, count(*) AS event_count FROM flagged WHERE NOT is_late GROUP BY tenant_id, window_ms
),
final_clock AS (
    SELECT max(event_ms) AS final_ms FROM clocked
)
