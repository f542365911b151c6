-- Commune articles by name, then id.
SELECT identifier AS id, name
FROM articles
WHERE infoboxes[1].name = 'Infobox Commune de France'
ORDER BY name, id
