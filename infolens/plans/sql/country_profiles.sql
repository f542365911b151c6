-- Footballers, films and skyscrapers per English country name.
-- Accented lower-case letters are first mapped one-to-one to unused ASCII characters,
-- so that DuckDB's byte-based levenshtein counts characters.
WITH fields AS (
    SELECT infoboxes[1].name AS kind, infoboxes[1].has_parts[1].has_parts AS f FROM articles
),
players AS (
    SELECT split_part(list_filter(f, lambda x: x.name = 'Nationalité')[1].value, ' ', 1) AS nationality,
           TRY_CAST(replace(nullif(regexp_extract(translate(list_filter(f, lambda x: x.name = 'Taille')[1].value, chr(160) || chr(8239), '  '), '^(\d,\d{2})\s', 1), ''), ',', '.') AS DOUBLE) AS height
    FROM fields WHERE kind = 'Infobox Footballeur'
),
matched AS (
    SELECT t.nationality, c.english
    FROM (SELECT DISTINCT nationality FROM players) t JOIN countries c ON left(t.nationality, 4) = left(c.french, 4)
    QUALIFY row_number() OVER (
        PARTITION BY t.nationality
        ORDER BY levenshtein(translate(lower(t.nationality), 'àáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿ', '0123456789!#$%&*+<=>?@^_~`|;:{'),
                             translate(lower(c.french), 'àáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿ', '0123456789!#$%&*+<=>?@^_~`|;:{')),
                 c.french) = 1
),
football AS (
    SELECT english AS country, count(*) AS n_players, avg(height) AS avg_height
    FROM players JOIN matched USING (nationality) GROUP BY 1
),
film_rows AS (
    SELECT split_part(translate(list_filter(f, lambda x: x.name = 'Pays de production')[1].value, chr(160) || chr(8239), '  '), ' ', 1) AS french,
           TRY_CAST(nullif(regexp_extract(translate(list_filter(f, lambda x: x.name = 'Durée')[1].value, chr(160) || chr(8239), '  '), '(\d+)\s+minutes', 1), '') AS INTEGER) AS minutes
    FROM fields WHERE kind = 'Infobox Cinéma (film)'
),
films AS (
    SELECT english AS country, count(*) AS n_films, avg(minutes) AS avg_duration
    FROM film_rows JOIN (SELECT DISTINCT french, english FROM countries) USING (french)
    WHERE minutes IS NOT NULL GROUP BY 1
),
buildings AS (
    SELECT c.english AS country, count(*) AS n_skyscrapers,
           max(TRY_CAST(replace(nullif(regexp_extract(translate(list_filter(f, lambda x: x.name = 'Hauteur')[1].value, chr(160) || chr(8239), '  '), '(\d+[.,\d]*)\sm', 1), ''), ',', '.') AS DOUBLE)) AS max_building_height
    FROM fields JOIN countries c ON list_filter(f, lambda x: x.name = 'Pays')[1].value = c.french
    WHERE kind = 'Infobox Gratte-ciel' GROUP BY 1
)
SELECT country, coalesce(n_players, 0), avg_height, coalesce(n_films, 0), avg_duration,
       coalesce(n_skyscrapers, 0), max_building_height
FROM (SELECT DISTINCT english AS country FROM countries)
LEFT JOIN football USING (country) LEFT JOIN films USING (country) LEFT JOIN buildings USING (country)
ORDER BY country
