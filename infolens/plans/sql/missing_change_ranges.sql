-- Gaps between neighbouring source offsets of the events that the feed holds.
WITH m AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages
),
held AS (
    SELECT DISTINCT j ->> '$.meta.topic' AS topic, (j ->> '$.meta.partition')::BIGINT AS source_partition,
           (j ->> '$.meta.offset')::BIGINT AS o
    FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.meta.topic') = 'VARCHAR'
      AND json_type(j, '$.meta.partition') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.meta.offset') IN ('BIGINT', 'UBIGINT')
),
pairs AS (
    SELECT *, lag(o) OVER (PARTITION BY topic, source_partition ORDER BY o) AS before FROM held
)
SELECT topic, source_partition, before + 1 AS first_offset, o - 1 AS last_offset, o - before - 1 AS n_missing
FROM pairs
WHERE o - before > 1
