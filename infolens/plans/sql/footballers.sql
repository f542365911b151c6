-- The typed player table.
WITH raw AS (
    SELECT identifier AS id, name,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Équipe')[1].value AS team,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Poste')[1].value AS position,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Nationalité')[1].value AS country,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Taille')[1].value AS taille,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Pied fort')[1].value AS pied_fort,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Décès')[1].value AS death
    FROM articles
    WHERE infoboxes[1].name = 'Infobox Footballeur'
),
typed AS (
    SELECT *,
           TRY_CAST(replace(nullif(regexp_extract(translate(taille, chr(160) || chr(8239), '  '), '^(\d,\d{2})\s', 1), ''), ',', '.') AS DOUBLE) AS height,
           replace(replace(replace(lower(translate(pied_fort, chr(160) || chr(8239), '  ')), 'gauche', 'left'), 'droit', 'right'), 'ambidextre', 'both') AS foot
    FROM raw
)
SELECT id, name, team, position, country, height, foot, death, death IS NULL AS is_alive FROM typed
