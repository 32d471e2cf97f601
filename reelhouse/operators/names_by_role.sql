-- Director names of every current film, one per distinct link id.
WITH films AS (SELECT DISTINCT id FROM film_work),
p AS (SELECT id, any_value(full_name) AS full_name FROM person GROUP BY id),
l AS (SELECT DISTINCT * FROM person_film_work WHERE role = 'director'),
n AS (SELECT l.film_work_id, p.full_name FROM l JOIN p ON p.id = l.person_id)
SELECT f.id AS film_work_id,
  coalesce((SELECT list(full_name ORDER BY full_name) FROM n WHERE n.film_work_id = f.id), []) AS names
FROM films f
