-- Per wiki: typed change events, bot events and the bot share in percent.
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
SELECT wiki, count(*) AS n_events,
       count(*) FILTER (WHERE coalesce(json_type(j, '$.bot') = 'BOOLEAN' AND j ->> '$.bot' = 'true', false)) AS n_bot,
       round(CAST(count(*) FILTER (WHERE coalesce(json_type(j, '$.bot') = 'BOOLEAN' AND j ->> '$.bot' = 'true', false)) AS DOUBLE)
             * 100 / count(*), 3) AS bot_pct
FROM valid
GROUP BY wiki
ORDER BY n_events DESC, wiki NULLS FIRST
