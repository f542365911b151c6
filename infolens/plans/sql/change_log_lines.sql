-- One 'Title: ..., User: ...' line per JSON-object message.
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
SELECT 'Title: ' || coalesce(j ->> '$.title', 'None') || ', User: ' || coalesce(j ->> '$.user', 'None') AS line
FROM o WHERE is_object
