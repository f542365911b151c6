-- Articles changed in the feed after their stored revision, or not stored at all.
WITH m AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages
),
changed AS (
    SELECT j ->> '$.title' AS title, max(TRY_CAST(j ->> '$.timestamp' AS BIGINT)) AS last_changed
    FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND j ->> '$.wiki' = 'frwiki' AND j ->> '$.type' IN ('edit', 'new')
      AND json_type(j, '$.namespace') IN ('BIGINT', 'UBIGINT') AND CAST(j ->> '$.namespace' AS BIGINT) = 0
      AND j ->> '$.title' IS NOT NULL
    GROUP BY 1
),
stored AS (
    SELECT name, max(date_modified) AS stored_modified FROM articles GROUP BY 1
)
SELECT title, name IS NOT NULL AS in_dump, stored_modified, last_changed
FROM changed LEFT JOIN stored ON name = title
WHERE stored_modified IS NULL OR last_changed * 1000000 > epoch_us(stored_modified)
