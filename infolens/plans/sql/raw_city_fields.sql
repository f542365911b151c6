-- Raw text of the commune fields from the first section of the first infobox.
SELECT identifier AS id, name,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Code postal')[1].value AS code_postal,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Population municipale')[1].value AS population_str,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Densité')[1].value AS density_str,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Coordonnées')[1].value AS coords_str,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Superficie')[1].value AS superficy_str,
       list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Maire Mandat')[1].value AS maire_mandat
FROM articles
WHERE infoboxes[1].name = 'Infobox Commune de France'
