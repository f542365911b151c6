-- Messages without a readable object or a complete meta, with the reason.
WITH m AS (
    SELECT "partition", "offset", value, CASE WHEN json_valid(value) THEN value END AS j
    FROM feed_messages
),
o AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           coalesce(json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(j ->> '$.timestamp' AS BIGINT) IS NOT NULL, false) AS has_ts
    FROM m
),
o2 AS (
    SELECT *, coalesce(json_type(j, '$.meta') = 'OBJECT'
                       AND json_exists(j, '$.meta.uri') AND json_exists(j, '$.meta.id')
                       AND json_exists(j, '$.meta.domain') AND json_exists(j, '$.meta.dt')
                       AND json_exists(j, '$.meta.offset'), false) AS has_meta
    FROM o
)
SELECT "partition", "offset", value, CASE WHEN is_object THEN 'no_meta' ELSE 'not_json' END AS reason
FROM o2 WHERE NOT (is_object AND has_meta)
