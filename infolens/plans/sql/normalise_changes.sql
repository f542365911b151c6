-- Forwarded records: JSON objects whose meta has all five keys; five meta and eleven top-level fields.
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
SELECT {'uri': j ->> '$.meta.uri', 'id': j ->> '$.meta.id', 'domain': j ->> '$.meta.domain',
        'dt': j ->> '$.meta.dt', 'offset': CASE WHEN json_type(j, '$.meta.offset') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.meta.offset' AS BIGINT) END} AS meta,
       CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
       j ->> '$.title' AS title, j ->> '$.comment' AS comment,
       CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS "timestamp",
       j ->> '$.user' AS "user", TRY_CAST(j ->> '$.bot' AS BOOLEAN) AS bot,
       CASE WHEN json_type(j, '$.length') = 'OBJECT'
            THEN {'old': TRY_CAST(j ->> '$.length.old' AS BIGINT), 'new': TRY_CAST(j ->> '$.length.new' AS BIGINT)} END AS length,
       j ->> '$.server_url' AS server_url, j ->> '$.server_name' AS server_name, j ->> '$.wiki' AS wiki,
       j ->> '$.parsedcomment' AS parsedcomment
FROM o2 WHERE is_object AND has_meta
