-- Height in metres from the first '<number> m'.
WITH raw AS (
    SELECT identifier AS id, name,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Pays')[1].value AS pays,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Hauteur')[1].value AS hauteur
    FROM articles
    WHERE infoboxes[1].name = 'Infobox Gratte-ciel'
),
typed AS (
    SELECT *,
           TRY_CAST(replace(nullif(regexp_extract(translate(hauteur, chr(160) || chr(8239), '  '), '(\d+[.,\d]*)\sm', 1), ''), ',', '.') AS DOUBLE) AS height
    FROM raw
),
buildings AS (
    SELECT t.id, t.name, c.english AS country, t.height
    FROM typed t JOIN countries c ON t.pays = c.french
),
stats AS (
    SELECT country, count(*) AS n_skyscrapers, max(height) AS max_height, min(height) AS min_height,
           avg(height) AS avg_height
    FROM buildings GROUP BY country
),
top AS (
    SELECT country, n_skyscrapers FROM stats ORDER BY n_skyscrapers DESC, country LIMIT 5
)
SELECT id, hauteur, height FROM typed
