-- Distinct values of the admin's value filters, ranked by code point.
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
v AS (
  SELECT DISTINCT 'type' AS field, type AS value FROM fw WHERE type IS NOT NULL
  UNION SELECT DISTINCT 'name', name FROM genre WHERE name IS NOT NULL
  UNION SELECT DISTINCT 'full_name', full_name FROM person WHERE full_name IS NOT NULL
)
SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) AS position FROM v
