-- The ten pages with the most changes of each hour.
WITH m AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages
),
hits AS (
    SELECT TRY_CAST(j ->> '$.timestamp' AS BIGINT) AS ts, j ->> '$.wiki' AS wiki, j ->> '$.title' AS title
    FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
),
counted AS (
    SELECT CAST(floor(ts / 3600) AS BIGINT) * 3600000 AS win_start, wiki, title, count(*) AS cnt
    FROM hits
    WHERE ts IS NOT NULL AND wiki IS NOT NULL AND title IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT win_start, row_number() OVER (PARTITION BY win_start ORDER BY cnt DESC, wiki, title) AS rank,
       wiki, title, cnt
FROM counted
QUALIFY rank <= 10
