-- Per (type, label): article rows whose first section carries the label, and those whose first such field has a value.
WITH typed AS (
    SELECT infoboxes[1].name AS infobox1_name, infoboxes[1].has_parts[1].has_parts AS fields
    FROM articles
    WHERE infoboxes[1].name IS NOT NULL
),
labelled AS (
    SELECT infobox1_name, fields,
           unnest(list_distinct(list_filter(list_transform(fields, lambda f: f.name), lambda n: n IS NOT NULL))) AS label
    FROM typed
)
SELECT infobox1_name, label, count(*) AS n_articles,
       count(*) FILTER (WHERE list_filter(fields, lambda f: f.name = label)[1].value IS NOT NULL) AS n_with_value
FROM labelled
GROUP BY infobox1_name, label
ORDER BY infobox1_name, n_articles DESC, label
