-- Articles per first-infobox name, largest first; no infobox is the NULL group.
SELECT infoboxes[1].name AS infobox1_name, count(*) AS n_articles
FROM articles
GROUP BY 1
ORDER BY n_articles DESC, infobox1_name ASC NULLS FIRST
