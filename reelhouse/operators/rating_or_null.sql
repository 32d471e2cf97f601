-- The API rating of every current film.
SELECT id, CASE WHEN rating = 0 THEN NULL ELSE rating END AS rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM film_work)
) WHERE rn = 1
