-- Distinct names of the existing genres linked to every current film.
WITH films AS (SELECT DISTINCT id FROM film_work),
g AS (SELECT DISTINCT id, name FROM genre),
n AS (SELECT DISTINCT gl.film_work_id, g.name FROM genre_film_work gl JOIN g ON g.id = gl.genre_id)
SELECT f.id AS film_work_id,
  coalesce((SELECT list(name ORDER BY name) FROM n WHERE n.film_work_id = f.id), []) AS genres
FROM films f
