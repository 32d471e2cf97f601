-- Film search documents, written as one flat join of films, credits and
-- genres that is then collapsed with DISTINCT aggregates.
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
p AS (SELECT id, any_value(full_name) AS full_name FROM person GROUP BY id),
g AS (SELECT id, any_value(name) AS name FROM genre GROUP BY id),
flat AS (
  SELECT fw.id, fw.title, fw.description, fw.rating,
         l.person_id, p.full_name, l.role, p.id AS pid, g.name AS gname
  FROM fw
  LEFT JOIN person_film_work l ON l.film_work_id = fw.id
  LEFT JOIN p ON p.id = l.person_id
  LEFT JOIN genre_film_work gl ON gl.film_work_id = fw.id
  LEFT JOIN g ON g.id = gl.genre_id
),
credits AS (
  SELECT id,
         list({'id': person_id, 'name': full_name, 'role': role}
              ORDER BY person_id, full_name NULLS FIRST, role NULLS FIRST) AS credits
  FROM (SELECT DISTINCT id, person_id, full_name, role FROM flat WHERE pid IS NOT NULL)
  GROUP BY id
),
genres AS (
  SELECT id, list(gname ORDER BY gname) AS genre
  FROM (SELECT DISTINCT id, gname FROM flat WHERE gname IS NOT NULL)
  GROUP BY id
),
films AS (SELECT DISTINCT id, title, description, rating FROM flat),
joined AS (
  SELECT f.*, coalesce(c.credits, []) AS credits, coalesce(g.genre, []) AS genre
  FROM films f LEFT JOIN credits c USING (id) LEFT JOIN genres g USING (id)
)
SELECT id, title, description, rating AS imdb_rating, genre,
  CASE WHEN len(list_filter(credits, lambda c: c.role = 'director')) > 0
       THEN list_filter(credits, lambda c: c.role = 'director')[-1].name ELSE '' END AS director,
  list_transform(list_filter(credits, lambda c: c.role = 'actor'), lambda c: c.name) AS actors_names,
  list_transform(list_filter(credits, lambda c: c.role = 'writer'), lambda c: c.name) AS writers_names,
  list_transform(list_filter(credits, lambda c: c.role = 'actor'), lambda c: {'id': c.id, 'name': c.name}) AS actors,
  list_transform(list_filter(credits, lambda c: c.role = 'writer'), lambda c: {'id': c.id, 'name': c.name}) AS writers
FROM joined
