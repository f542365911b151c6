-- Per page: edits, first and last edit, and the latest edit's user and length.
WITH m AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages
),
first_messages AS (
    SELECT * FROM m
    QUALIFY row_number() OVER (
        PARTITION BY CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.meta.id') = 'VARCHAR'
                          THEN 'id:' || (j ->> '$.meta.id') ELSE 'at:' || "partition" || ':' || "offset" END
        ORDER BY arrived, "partition", "offset") = 1
),
edits AS (
    SELECT j ->> '$.wiki' AS wiki, j ->> '$.title' AS title, (j ->> '$.timestamp')::BIGINT AS ts,
           arrived, "partition", "offset", j ->> '$.user' AS user_name,
           CASE WHEN json_type(j, '$.length.new') IN ('BIGINT', 'UBIGINT') THEN (j ->> '$.length.new')::BIGINT END AS len
    FROM first_messages
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND (j ->> '$.type') IN ('edit', 'new') AND (j ->> '$.wiki') IS NOT NULL AND (j ->> '$.title') IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wiki, title ORDER BY ts DESC, arrived DESC, "partition" DESC, "offset" DESC) AS r
    FROM edits
)
SELECT wiki, title, count(*), min(ts), max(ts), max(user_name) FILTER (WHERE r = 1), max(len) FILTER (WHERE r = 1)
FROM ranked
GROUP BY wiki, title
