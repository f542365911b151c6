-- Communes whose stated density is off population / area by more than 5 % (relative).
WITH raw AS (
    SELECT identifier AS id, name,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Code postal')[1].value AS code_postal,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Population municipale')[1].value AS population_str,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Densité')[1].value AS density_str,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Coordonnées')[1].value AS coords_str,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Superficie')[1].value AS superficy_str,
           list_filter(infoboxes[1].has_parts[1].has_parts, lambda f: f.name = 'Maire Mandat')[1].value AS maire_mandat
    FROM articles
    WHERE infoboxes[1].name = 'Infobox Commune de France'
),
spaced AS (
    SELECT *,
           translate(code_postal, chr(160) || chr(8239), '  ') AS cp,
           translate(population_str, chr(160) || chr(8239), '  ') AS pop,
           replace(translate(density_str, chr(160) || chr(8239), '  '), ' ', '') AS dens,
           translate(coords_str, chr(160) || chr(8239), '  ') AS coo,
           replace(translate(superficy_str, chr(160) || chr(8239), '  '), ' ', '') AS sup,
           translate(maire_mandat, chr(160) || chr(8239), '  ') AS mm
    FROM raw
),
parts AS (
    SELECT *,
           replace(nullif(regexp_extract(pop, '([\d\s]+)\s*hab\.', 1), ''), ' ', '') AS pop_digits,
           TRY_CAST(nullif(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 1), '') AS BIGINT) * 3600
             + TRY_CAST(nullif(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 2), '') AS BIGINT) * 60
             + TRY_CAST(nullif(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 3), '') AS BIGINT) AS lat_arcsec,
           TRY_CAST(nullif(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 5), '') AS BIGINT) * 3600
             + TRY_CAST(nullif(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 6), '') AS BIGINT) * 60
             + TRY_CAST(nullif(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 7), '') AS BIGINT) AS lon_arcsec,
           lower(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 4)) AS lat_dir,
           lower(regexp_extract(coo, '(?i)^(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(nord|sud)\s*,\s*(\d+)\s*°\s*(\d+)\s*′\s*(\d+)\s*″\s*(est|ouest)', 8)) AS lon_dir
    FROM spaced
),
typed AS (
    SELECT id, name, code_postal, population_str, density_str, coords_str, superficy_str, maire_mandat,
           nullif(regexp_extract(mm, '^(.+?)\s+(\d{4})', 1), '') AS mayor,
           TRY_CAST(nullif(regexp_extract(mm, '^(.+?)\s+(\d{4})', 2), '') AS INTEGER) AS start_year,
           TRY_CAST(nullif(regexp_extract(mm, '-\s*(\d{4})$', 1), '') AS INTEGER) AS end_year,
           nullif(regexp_extract(cp, '\d+\.?\d*', 0), '') AS postal_code,
           CASE WHEN regexp_full_match(pop_digits, '[0-9]+') THEN TRY_CAST(pop_digits AS INTEGER) END AS population,
           TRY_CAST(nullif(regexp_extract(pop, '\([^)]*?(\d{4})', 1), '') AS INTEGER) AS year,
           TRY_CAST(replace(nullif(regexp_extract(dens, '(\d+(?:[,.]\d+)?)hab\./km2', 1), ''), ',', '.') AS DOUBLE) AS density_km2,
           CASE WHEN lat_dir = 'sud' THEN -1 ELSE 1 END * (CAST((lat_arcsec * 5 + 9) // 18 AS DOUBLE) / 1000) AS lat,
           CASE WHEN lon_dir = 'ouest' THEN -1 ELSE 1 END * (CAST((lon_arcsec * 5 + 9) // 18 AS DOUBLE) / 1000) AS lon,
           TRY_CAST(replace(nullif(regexp_extract(sup, '(\d+(?:[,.]\d+)?)km2', 1), ''), ',', '.') AS DOUBLE) AS area_km2
    FROM parts
)
, judged AS (
    SELECT id, name, population, area_km2, density_km2,
           population / area_km2 AS computed_density,
           abs((population / area_km2 - density_km2) / density_km2) AS relative_gap
    FROM typed
    WHERE population IS NOT NULL AND area_km2 IS NOT NULL AND area_km2 <> 0
      AND density_km2 IS NOT NULL AND density_km2 <> 0
)
SELECT * FROM judged WHERE relative_gap > 0.05
