-- The corpus headline numbers in report order.
SELECT count(*) AS n_articles,
       CAST(sum(version.number_of_characters) AS BIGINT) AS total_char,
       avg(version.number_of_characters) AS avg_char_per_article
FROM articles
