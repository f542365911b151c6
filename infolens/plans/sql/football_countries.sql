-- Distinct countries of the footballer statistics.
-- Accented lower-case letters are first mapped one-to-one to unused ASCII characters,
-- so that DuckDB's byte-based levenshtein counts characters.
WITH players AS (
    SELECT list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Nationalité')[1].value AS country,
           TRY_CAST(replace(nullif(regexp_extract(translate(list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Taille')[1].value, chr(160) || chr(8239), '  '), '^(\d,\d{2})\s', 1), ''), ',', '.') AS DOUBLE) AS height,
           replace(replace(replace(lower(translate(list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Pied fort')[1].value, chr(160) || chr(8239), '  ')), 'gauche', 'left'), 'droit', 'right'), 'ambidextre', 'both') AS foot
    FROM articles
    WHERE infoboxes[1].name = 'Infobox Footballeur'
),
tokens AS (
    SELECT split_part(country, ' ', 1) AS nationality, foot, height FROM players WHERE country IS NOT NULL
),
candidates AS (
    SELECT t.nationality, c.french, c.english,
           levenshtein(translate(lower(t.nationality), 'àáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿ', '0123456789!#$%&*+<=>?@^_~`|;:{'),
                       translate(lower(c.french), 'àáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿ', '0123456789!#$%&*+<=>?@^_~`|;:{')) AS distance
    FROM (SELECT DISTINCT nationality FROM tokens) t
    JOIN countries c ON left(t.nationality, 4) = left(c.french, 4)
),
best AS (
    SELECT nationality, french, english, distance FROM (
        SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY distance, french) AS rn FROM candidates
    ) WHERE rn = 1
),
stats AS (
    SELECT b.english AS country_ref, t.foot, count(*) AS n_players, avg(t.height) AS avg_height
    FROM tokens t JOIN best b USING (nationality)
    GROUP BY 1, 2
    HAVING t.foot IN ('left', 'right', 'both') OR t.foot IS NULL
),
share AS (
    SELECT country_ref,
           100.0 * sum(n_players) FILTER (WHERE foot = 'right')
           / (sum(n_players) FILTER (WHERE foot = 'right') + sum(n_players) FILTER (WHERE foot = 'left')) AS pct_right
    FROM stats WHERE foot IN ('left', 'right') GROUP BY country_ref
),
selected AS (
    SELECT s.country_ref, s.foot, s.n_players, s.avg_height, sh.pct_right
    FROM stats s LEFT JOIN share sh USING (country_ref)
    WHERE s.country_ref LIKE '%' AND s.foot LIKE '%'
    ORDER BY s.n_players DESC, s.foot NULLS FIRST, s.country_ref
    LIMIT 5
)
SELECT DISTINCT country_ref FROM stats ORDER BY country_ref
