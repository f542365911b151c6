-- Duration summaries of the five top genres, capitalised, by median descending.
-- Quartiles are stated exactly (rank ceil(n/4) and ceil(3n/4)); the job's sketch equals them at these sizes.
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
),
kept AS (SELECT * FROM films WHERE country IS NOT NULL AND country <> 'Afrique'),
top AS (
    SELECT genre FROM kept GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 5
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY duration_m) AS r,
           count(*) OVER (PARTITION BY genre) AS n
    FROM films
),
summary AS (
    SELECT genre, max(n) AS n_movies,
           max(CASE WHEN r = CAST(ceil(0.25 * n) AS BIGINT) THEN duration_m END) AS dur_q1,
           max(CASE WHEN r = CAST(ceil(0.75 * n) AS BIGINT) THEN duration_m END) AS dur_q3,
           max(duration_m) AS max_duration, min(duration_m) AS min_duration,
           avg(duration_m) AS avg_duration, median(duration_m) AS median_duration
    FROM ranked GROUP BY genre
)

SELECT upper(left(genre, 1)) || substr(genre, 2) AS genre, n_movies, dur_q1, dur_q3, max_duration, min_duration,
       avg_duration, CAST(median_duration AS DOUBLE) AS median_duration
FROM summary WHERE genre IN (SELECT genre FROM top)
ORDER BY median_duration DESC, genre
