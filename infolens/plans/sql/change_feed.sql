-- Every JSON-object message: id as text, title, server name, bot flag.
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
valid AS (
    SELECT *, CAST(j ->> '$.timestamp' AS BIGINT) AS ts, j ->> '$.wiki' AS wiki FROM o WHERE is_object AND has_ts
)
SELECT CAST(CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS VARCHAR) AS id, j ->> '$.title' AS title,
       j ->> '$.server_name' AS server_name, TRY_CAST(j ->> '$.bot' AS BOOLEAN) AS bot
FROM o WHERE is_object
