-- Nationality tokens without a country of the same first four characters, and the nearest country name.
-- Accented lower-case letters are first mapped one-to-one to unused ASCII characters,
-- so that DuckDB's byte-based levenshtein counts characters.
WITH tokens AS (
    SELECT split_part(list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Nationalité')[1].value, ' ', 1) AS nationality
    FROM articles
    WHERE infoboxes[1].name = 'Infobox Footballeur'
),
counted AS (
    SELECT nationality, count(*) AS n_players FROM tokens WHERE nationality IS NOT NULL GROUP BY 1
),
lone AS (
    SELECT * FROM counted WHERE left(nationality, 4) NOT IN (SELECT left(french, 4) FROM countries)
),
pairs AS (
    SELECT l.*, c.french, c.english,
           levenshtein(translate(lower(l.nationality), 'àáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿ', '0123456789!#$%&*+<=>?@^_~`|;:{'),
                       translate(lower(c.french), 'àáâãäåæçèéêëìíîïñòóôõöøœùúûüýÿ', '0123456789!#$%&*+<=>?@^_~`|;:{')) AS distance
    FROM lone l CROSS JOIN countries c
)
SELECT nationality, n_players, french, english, distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY nationality ORDER BY distance, french, english) = 1
ORDER BY n_players DESC, nationality
