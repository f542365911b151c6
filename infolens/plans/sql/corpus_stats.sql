-- Total and mean characters over non-null counts; every row counts as an article.
SELECT CAST(sum(version.number_of_characters) AS BIGINT) AS total_char,
       avg(version.number_of_characters) AS avg_char_per_article,
       count(*) AS n_articles
FROM articles
