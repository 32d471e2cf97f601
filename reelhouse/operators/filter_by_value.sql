-- Current films whose type is exactly "movie".
SELECT id, title AS label FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM film_work)
) WHERE rn = 1 AND type = 'movie'
