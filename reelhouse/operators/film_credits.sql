-- Distinct credits of every current film, sorted by person id, name, role.
WITH films AS (SELECT DISTINCT id FROM film_work),
p AS (SELECT id, any_value(full_name) AS full_name FROM person GROUP BY id),
c AS (
  SELECT DISTINCT l.film_work_id, l.person_id, p.full_name AS name, l.role
  FROM person_film_work l JOIN p ON p.id = l.person_id
)
SELECT f.id AS film_work_id,
  coalesce((SELECT list({'person_id': person_id, 'name': name, 'role': role}
                        ORDER BY person_id, name NULLS FIRST, role NULLS FIRST)
            FROM c WHERE c.film_work_id = f.id), []) AS credits
FROM films f
