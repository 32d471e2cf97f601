-- The API record for every logged detail call; only a canonical id of a
-- current film is found.
WITH r AS (SELECT DISTINCT request_id, film_ref FROM api_requests WHERE endpoint = 'detail'),
items AS (
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
p AS (SELECT id, any_value(full_name) AS full_name FROM person GROUP BY id),
l AS (SELECT DISTINCT * FROM person_film_work),
gl AS (SELECT DISTINCT * FROM genre_film_work),
g AS (SELECT DISTINCT id, name FROM genre),
credits AS (
  SELECT l.film_work_id AS id,
    list(p.full_name ORDER BY p.full_name) FILTER (WHERE l.role = 'actor') AS actors,
    list(p.full_name ORDER BY p.full_name) FILTER (WHERE l.role = 'director') AS directors,
    list(p.full_name ORDER BY p.full_name) FILTER (WHERE l.role = 'scenarist') AS writers
  FROM l JOIN p ON p.id = l.person_id GROUP BY l.film_work_id
),
genres AS (
  SELECT gl.film_work_id AS id, list(g.name ORDER BY g.name) AS genres
  FROM gl JOIN g ON g.id = gl.genre_id GROUP BY gl.film_work_id
)
SELECT fw.id, fw.title, fw.description, fw.creation_date,
  CASE WHEN fw.rating = 0 THEN NULL ELSE fw.rating END AS rating, fw.type,
  coalesce(genres.genres, []) AS genres, coalesce(credits.actors, []) AS actors,
  coalesce(credits.directors, []) AS directors, coalesce(credits.writers, []) AS writers
FROM fw LEFT JOIN credits USING (id) LEFT JOIN genres USING (id)
)
SELECT r.request_id, items.id IS NOT NULL AS found, items.id, items.title, items.description, items.creation_date,
  items.rating, items.type, items.genres, items.actors, items.directors, items.writers
FROM r LEFT JOIN items
  ON items.id = r.film_ref
 AND regexp_full_match(r.film_ref, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
