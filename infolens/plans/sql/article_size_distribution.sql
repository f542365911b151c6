-- Articles per power-of-two range of character count ([0, 2), [2, 4), [4, 8), ...), with percent share.
WITH sized AS (
    SELECT version.number_of_characters AS n FROM articles
),
bucketed AS (
    SELECT CASE WHEN n IS NULL THEN NULL
                WHEN n < 2 THEN 0
                ELSE (SELECT max(k) FROM range(1, 32) AS r(k) WHERE (CAST(1 AS BIGINT) << k) <= n) END AS b
    FROM sized
),
counts AS (
    SELECT b, count(*) AS n_articles FROM bucketed GROUP BY b
)
SELECT CASE WHEN b > 0 THEN CAST(1 AS BIGINT) << b WHEN b = 0 THEN 0 END AS size_from,
       CAST(1 AS BIGINT) << (b + 1) AS size_to,
       n_articles,
       round(CAST(n_articles AS DOUBLE) * 100 / sum(n_articles) OVER (), 3) AS pct
FROM counts
ORDER BY size_from NULLS FIRST
