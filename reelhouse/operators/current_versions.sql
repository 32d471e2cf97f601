-- The current version of every film: greatest modified, NULL lowest.
SELECT id, title, description, creation_date, rating, type, certificate, file_path, created, modified
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM film_work)
) WHERE rn = 1
