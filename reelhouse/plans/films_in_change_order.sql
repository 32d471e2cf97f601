-- The films of the pass over (2026-01-01, 2027-06-01] in delivery order:
-- their own last change ascending, NULL last, then id.
WITH w AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS lo, TIMESTAMPTZ '2027-06-01 00:00:00+00' AS hi),
cur AS (
  SELECT id, modified FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
present AS (SELECT DISTINCT id FROM film_work, w WHERE modified IS NULL OR modified <= w.hi),
chosen AS (
  SELECT DISTINCT id FROM film_work, w WHERE modified > w.lo AND modified <= w.hi
  UNION SELECT l.film_work_id FROM person_film_work l JOIN person x ON x.id = l.person_id, w WHERE x.modified > w.lo AND x.modified <= w.hi
  UNION SELECT l.film_work_id FROM genre_film_work l JOIN genre x ON x.id = l.genre_id, w WHERE x.modified > w.lo AND x.modified <= w.hi
)
SELECT cur.id, cur.modified, row_number() OVER (ORDER BY cur.modified ASC NULLS LAST, cur.id) AS position
FROM cur WHERE cur.id IN (SELECT id FROM chosen) AND cur.id IN (SELECT id FROM present)
