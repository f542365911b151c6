-- The dump with the type lifted to a column and the character count flattened.
SELECT identifier, name, infoboxes[1].name AS infobox1_name,
       date_created AT TIME ZONE 'UTC' AS date_created, date_modified AT TIME ZONE 'UTC' AS date_modified,
       version.number_of_characters AS n_chars, infoboxes
FROM articles
