-- Closed three-second windows per wiki under a one-second watermark.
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
),
watermark AS (SELECT (max(ts) - 1) * 1000 AS wm FROM valid),
counted AS (
    SELECT CAST(floor(ts / 3) AS BIGINT) * 3000 AS win_start, wiki, count(*) AS cnt
    FROM valid
    GROUP BY 1, 2
)
SELECT win_start, win_start + 3000 AS win_end, wiki, cnt
FROM counted, watermark WHERE win_start + 3000 <= wm
