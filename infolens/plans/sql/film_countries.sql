-- Distinct countries of the genre-by-country film table.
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
SELECT DISTINCT country FROM films WHERE country IS NOT NULL AND country <> 'Afrique' ORDER BY country
