-- For every deleted film, person or genre: whether it exists and its links.
WITH d AS (
  SELECT DISTINCT CASE entity WHEN 'film_work' THEN 'film' ELSE entity END AS kind, lower(target_id) AS id
  FROM catalog_edits
  WHERE action = 'delete' AND entity IN ('film_work', 'person', 'genre') AND target_id IS NOT NULL
)
SELECT d.kind, d.id,
  CASE d.kind WHEN 'film' THEN EXISTS (SELECT 1 FROM film_work x WHERE x.id = d.id)
              WHEN 'person' THEN EXISTS (SELECT 1 FROM person x WHERE x.id = d.id)
              ELSE EXISTS (SELECT 1 FROM genre x WHERE x.id = d.id) END AS "exists",
  CASE d.kind WHEN 'film' THEN (SELECT count(*) FROM person_film_work l WHERE l.film_work_id = d.id)
              WHEN 'person' THEN (SELECT count(*) FROM person_film_work l WHERE l.person_id = d.id)
              ELSE 0 END AS credit_links,
  CASE d.kind WHEN 'film' THEN (SELECT count(*) FROM genre_film_work l WHERE l.film_work_id = d.id)
              WHEN 'genre' THEN (SELECT count(*) FROM genre_film_work l WHERE l.genre_id = d.id)
              ELSE 0 END AS genre_links
FROM d
