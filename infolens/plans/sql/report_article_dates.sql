-- Dated creation quarters only.
SELECT CAST(year(date_created AT TIME ZONE 'UTC') AS VARCHAR) || '-Q'
       || CAST(quarter(date_created AT TIME ZONE 'UTC') AS VARCHAR) AS q_created,
       count(*) AS n_articles
FROM articles
WHERE date_created IS NOT NULL
GROUP BY 1
ORDER BY 1
