-- Articles per UTC quarter of creation, or of modification when undated.
WITH dated AS (SELECT coalesce(date_created, date_modified) AS t FROM articles)
SELECT coalesce(CAST(year(t AT TIME ZONE 'UTC') AS VARCHAR) || '-Q'
                || CAST(quarter(t AT TIME ZONE 'UTC') AS VARCHAR), '') AS q_created,
       count(*) AS n_articles
FROM dated
GROUP BY 1
ORDER BY 1
