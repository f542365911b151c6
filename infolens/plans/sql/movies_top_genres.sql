-- Top genres by film count (top ten, cut to five).
WITH raw AS (
    SELECT identifier AS id, name,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Pays de production')[1].value AS pays,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Genre')[1].value AS genre_raw,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Durée')[1].value AS duree
    FROM articles
    WHERE infoboxes[1].name = 'Infobox Cinéma (film)'
),
typed AS (
    SELECT id, name, pays, genre_raw, duree,
           split_part(translate(pays, chr(160) || chr(8239), '  '), ' ', 1) AS country,
           coalesce(replace(lower(split_part(translate(genre_raw, chr(160) || chr(8239), '  '), ' ', 1)), ',', ''), 'unknown') AS genre,
           TRY_CAST(nullif(regexp_extract(translate(duree, chr(160) || chr(8239), '  '), '(\d+)\s+minutes', 1), '') AS INTEGER) AS duration_m
    FROM raw
),
films AS (
    SELECT id, name AS title, country, genre, duration_m FROM typed WHERE duration_m IS NOT NULL
)
,
gc AS (
    SELECT genre, country, count(*) AS n_movies, avg(duration_m) AS avg_duration
    FROM films WHERE country IS NOT NULL AND country <> 'Afrique' GROUP BY genre, country
),
top_genres AS (
    SELECT genre, CAST(sum(n_movies) AS BIGINT) AS n_movies FROM gc GROUP BY genre
    ORDER BY n_movies DESC, genre LIMIT 5
),
top_countries AS (
    SELECT country, CAST(sum(n_movies) AS BIGINT) AS n_movies FROM gc GROUP BY country
    ORDER BY n_movies DESC, country LIMIT 5
),
cells AS (
    SELECT genre, country, avg_duration, n_movies FROM gc
    WHERE genre IN (SELECT genre FROM top_genres) AND country IN (SELECT country FROM top_countries)
      AND genre LIKE '%'
)
SELECT genre, n_movies FROM top_genres ORDER BY n_movies DESC, genre
