-- Administrative fields of each commune article row, as text.
SELECT identifier AS id, name,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Pays')[1].value AS country,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Région')[1].value AS region,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Département')[1].value AS department,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Code commune')[1].value AS insee_code,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Gentilé')[1].value AS demonym,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Altitude')[1].value AS altitude
FROM articles
WHERE infoboxes[1].name = 'Infobox Commune de France'
