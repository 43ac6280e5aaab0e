-- DuckDB statement of the usable user changelog versions, for checking the Spark jobs.
-- Views expected: user_records, schema_versions. The CTE user_versions has one
-- row per distinct keyed record that is a deletion (null value) or decodes and
-- conforms to a schema registered under user-topic-value.
WITH u_records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", value FROM user_records WHERE "key" IS NOT NULL
),
u_registered AS (
    SELECT DISTINCT subject, schema_id, schema FROM schema_versions
),
u_fields AS (
    SELECT DISTINCT schema_id, i AS pos,
           json_extract_string(f, '$.name') AS name,
           json_type(f, '$.type') = 'ARRAY' AS is_union,
           CASE WHEN json_type(f, '$.type') = 'ARRAY'
                THEN CAST(json_extract(f, '$.type') AS VARCHAR[])
                ELSE [json_extract_string(f, '$.type')] END AS types,
           json_exists(f, '$.default') AS has_default
    FROM (SELECT schema_id, i, json_extract(schema, '$.fields[' || i || ']') AS f
          FROM u_registered, range(CAST(json_array_length(schema, '$.fields') AS BIGINT)) AS r(i))
),
u_headed AS (
    SELECT *,
           value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' AS hdr,
           CASE WHEN value IS NOT NULL AND octet_length(value) >= 5
                THEN CAST(('0x' || substr(hex(value), 3, 8))::BIGINT
                          - CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER)
           END AS sid,
           try(decode(unhex(substr(hex(value), 11)))) AS body
    FROM u_records
),
u_candidates AS (
    SELECT h.* FROM u_headed h
    WHERE h.hdr AND EXISTS (SELECT 1 FROM u_registered r WHERE r.subject = h.topic || '-value' AND r.schema_id = h.sid)
      AND h.body IS NOT NULL AND json_valid(h.body) AND json_type(h.body) = 'OBJECT'
),
u_checks AS (
    SELECT c.topic, c."offset",
           bool_and(CASE
               WHEN json_type(c.body, '$."' || f.name || '"') IS NULL THEN f.has_default
               WHEN json_type(c.body, '$."' || f.name || '"') = 'NULL' THEN list_contains(f.types, 'null')
               WHEN json_type(c.body, '$."' || f.name || '"') = 'VARCHAR' THEN list_contains(f.types, 'string')
               WHEN json_type(c.body, '$."' || f.name || '"') = 'BIGINT'
                    OR (json_type(c.body, '$."' || f.name || '"') = 'UBIGINT'
                        AND CAST(json_extract(c.body, '$."' || f.name || '"') AS UBIGINT) <= 9223372036854775807)
                    THEN list_contains(f.types, 'long') OR list_contains(f.types, 'int')
               ELSE false END) AS conforms
    FROM u_candidates c JOIN u_fields f ON f.schema_id = c.sid
    GROUP BY c.topic, c."offset"
),
u_decoded AS (
    SELECT c."offset", c."key", c."timestamp", c.sid,
           json_extract_string(c.body, '$.name') AS name,
           json_extract_string(c.body, '$.lastName') AS last_name,
           json_extract_string(c.body, '$.tenantId') AS tenant_id,
           json_extract_string(c.body, '$.department') AS department
    FROM u_candidates c JOIN u_checks k USING (topic, "offset")
    WHERE k.conforms
),
user_versions AS (
    SELECT "offset", "key", decode("key") AS user_id, "timestamp", epoch_us("timestamp") // 1000 AS ts_ms,
           false AS deleted, sid AS schema_id, name, last_name, tenant_id, department
    FROM u_decoded
    UNION ALL
    SELECT "offset", "key", decode("key"), "timestamp", epoch_us("timestamp") // 1000, true,
           CAST(NULL AS INTEGER), NULL, NULL, NULL, NULL
    FROM u_records WHERE value IS NULL
),
intervals AS (
    SELECT *, lead(ts_ms) OVER (PARTITION BY "key" ORDER BY ts_ms, "offset") AS valid_to_ms FROM user_versions
),
latest AS (
    SELECT * FROM user_versions QUALIFY row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC) = 1
)
