-- Sessions of each contributor: changes at most an hour after the one before.
WITH m AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages
),
first_messages AS (
    SELECT j FROM m
    QUALIFY row_number() OVER (
        PARTITION BY CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.meta.id') = 'VARCHAR'
                          THEN 'id:' || (j ->> '$.meta.id') ELSE 'at:' || "partition" || ':' || "offset" END
        ORDER BY arrived, "partition", "offset") = 1
),
changes AS (
    SELECT j ->> '$.user' AS user_name, (j ->> '$.timestamp')::BIGINT AS ts, j ->> '$.wiki' AS wiki, j ->> '$.title' AS title
    FROM first_messages
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND (j ->> '$.user') IS NOT NULL
),
opened AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts) > 3600, true)::INT AS opens FROM changes
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS n FROM opened
)
SELECT user_name, min(ts), max(ts), count(*),
       count(DISTINCT CASE WHEN wiki IS NOT NULL AND title IS NOT NULL THEN {'w': wiki, 't': title} END)
FROM numbered
GROUP BY user_name, n
