-- Articles per UTC creation quarter; undated articles form the '' bucket.
SELECT coalesce(CAST(year(date_created AT TIME ZONE 'UTC') AS VARCHAR) || '-Q'
                || CAST(quarter(date_created AT TIME ZONE 'UTC') AS VARCHAR), '') AS q_created,
       count(*) AS n_articles
FROM articles
GROUP BY 1
ORDER BY 1
