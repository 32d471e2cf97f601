-- The mark after a pass over (2026-01-01, 2027-06-01]: the greatest modified
-- among film, person and genre rows in the window, and how many qualified.
WITH r AS (
  SELECT modified FROM film_work UNION ALL SELECT modified FROM person UNION ALL SELECT modified FROM genre
)
SELECT coalesce(max(modified), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS mark, count(*) AS changed_rows
FROM r WHERE modified > TIMESTAMPTZ '2026-01-01 00:00:00+00' AND modified <= TIMESTAMPTZ '2027-06-01 00:00:00+00'
