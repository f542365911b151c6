-- One message per event: the first by arrival, then partition and offset.
WITH m AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_messages
),
keyed AS (
    SELECT * EXCLUDE (j),
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.meta.id') = 'VARCHAR'
                THEN 'id:' || (j ->> '$.meta.id')
                ELSE 'at:' || "partition" || ':' || "offset" END AS event
    FROM m
)
SELECT "partition", "offset", arrived, key, value
FROM keyed
QUALIFY row_number() OVER (PARTITION BY event ORDER BY arrived, "partition", "offset") = 1
