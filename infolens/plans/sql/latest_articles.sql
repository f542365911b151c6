-- One row per identifier: the latest revision (modification date, then characters, then name) and its row count.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY identifier
                                 ORDER BY date_modified DESC NULLS LAST,
                                          version.number_of_characters DESC NULLS LAST,
                                          name DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY identifier) AS n_rows
    FROM articles
)
SELECT identifier, name, date_created AT TIME ZONE 'UTC' AS date_created,
       date_modified AT TIME ZONE 'UTC' AS date_modified, CASE WHEN version IS NOT NULL THEN {'number_of_characters': version.number_of_characters} END AS version,
       infoboxes, n_rows
FROM ranked WHERE rn = 1
