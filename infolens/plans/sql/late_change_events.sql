-- Events whose three-second window had closed (largest earlier event time minus one second, in arrival order).
WITH m AS (
    SELECT "partition", "offset", arrived, value, CASE WHEN json_valid(value) THEN value END AS j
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
),
ordered AS (
    SELECT *, max(ts) OVER (ORDER BY arrived, "partition", "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM valid
)
SELECT "partition", "offset", arrived AT TIME ZONE 'UTC' AS arrived, wiki, ts AS "timestamp",
       CAST(floor(ts / 3) AS BIGINT) * 3000 AS win_start,
       CAST(floor(ts / 3) AS BIGINT) * 3000 + 3000 AS win_end,
       seen * 1000 - 1000 AS watermark_ms
FROM ordered
WHERE CAST(floor(ts / 3) AS BIGINT) * 3000 + 3000 <= seen * 1000 - 1000
