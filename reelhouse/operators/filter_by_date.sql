-- Current films premiering in 2026 (the year of 2026-06-15).
SELECT id, creation_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM film_work)
) WHERE rn = 1 AND creation_date >= DATE '2026-01-01' AND creation_date < DATE '2027-01-01'
