-- Display labels of every film (current title), person and genre.
SELECT 'film' AS kind, id, title AS label FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM film_work)
) WHERE rn = 1
UNION ALL SELECT DISTINCT 'person', id, full_name FROM person
UNION ALL SELECT DISTINCT 'genre', id, name FROM genre
