-- One row per infobox field, with its place in the article.
WITH boxes AS (
    SELECT identifier, name, unnest(infoboxes) AS box, generate_subscripts(infoboxes, 1) AS i FROM articles
),
parts AS (
    SELECT identifier, name, i, box.name AS infobox, unnest(box.has_parts) AS part,
           generate_subscripts(box.has_parts, 1) AS s
    FROM boxes
),
fields AS (
    SELECT identifier, name, i, infobox, s, part.name AS section, unnest(part.has_parts) AS field,
           generate_subscripts(part.has_parts, 1) AS f
    FROM parts
)
SELECT identifier, name, i, infobox, s, section, f, field.name AS label, field.value AS value
FROM fields
WHERE field IS NOT NULL
