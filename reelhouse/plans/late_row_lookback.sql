-- Rows changed in the 40 days up to and including 2026-01-01.
WITH w AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS mark),
r AS (
  SELECT 'film_work' AS "table", id, modified FROM film_work
  UNION ALL SELECT 'person', id, modified FROM person
  UNION ALL SELECT 'genre', id, modified FROM genre
)
SELECT "table", id, max(modified) AS modified FROM r, w
WHERE modified > w.mark - INTERVAL 40 DAY AND modified <= w.mark
GROUP BY "table", id
