-- Messages per first server-name label, without commons and unknown servers.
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
, labels AS (SELECT split_part(j ->> '$.server_name', '.', 1) AS label FROM o WHERE is_object)
SELECT label AS country, count(*) AS n FROM labels WHERE label IS NOT NULL AND label <> 'commons' GROUP BY label
