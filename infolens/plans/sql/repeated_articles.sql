-- Identifiers present more than once, with rows, distinct (modification date, characters) revisions and latest date.
SELECT identifier, count(*) AS n_rows,
       count(DISTINCT (coalesce(CAST(date_modified AS VARCHAR), '~'), coalesce(version.number_of_characters, -1))) AS n_revisions,
       max(date_modified) AT TIME ZONE 'UTC' AS latest_modified
FROM articles
GROUP BY identifier
HAVING count(*) > 1
ORDER BY n_rows DESC, identifier
