-- Films one pass over (2026-01-01, 2027-06-01] rebuilds, with the reasons.
WITH w AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS lo, TIMESTAMPTZ '2027-06-01 00:00:00+00' AS hi),
films AS (SELECT DISTINCT id FROM film_work, w WHERE modified IS NULL OR modified <= w.hi),
f AS (SELECT DISTINCT id FROM film_work, w WHERE modified > w.lo AND modified <= w.hi),
p AS (SELECT DISTINCT l.film_work_id AS id FROM person_film_work l JOIN person x ON x.id = l.person_id, w
      WHERE x.modified > w.lo AND x.modified <= w.hi),
g AS (SELECT DISTINCT l.film_work_id AS id FROM genre_film_work l JOIN genre x ON x.id = l.genre_id, w
      WHERE x.modified > w.lo AND x.modified <= w.hi),
any_reason AS (SELECT id FROM f UNION SELECT id FROM p UNION SELECT id FROM g)
SELECT a.id AS film_work_id,
  a.id IN (SELECT id FROM f) AS by_film, a.id IN (SELECT id FROM p) AS by_person, a.id IN (SELECT id FROM g) AS by_genre
FROM any_reason a WHERE a.id IN (SELECT id FROM films)
