-- Actors and writers of every current film, in credit order.
WITH films AS (SELECT DISTINCT id FROM film_work),
p AS (SELECT DISTINCT id, full_name FROM person),
c AS (SELECT DISTINCT l.film_work_id, l.person_id, p.full_name AS name, l.role
      FROM person_film_work l JOIN p ON p.id = l.person_id WHERE l.role IN ('actor', 'writer')),
a AS (SELECT film_work_id, list({'id': person_id, 'name': name} ORDER BY person_id, name NULLS FIRST) AS v,
             list(name ORDER BY person_id, name NULLS FIRST) AS n FROM c WHERE role = 'actor' GROUP BY 1),
w AS (SELECT film_work_id, list({'id': person_id, 'name': name} ORDER BY person_id, name NULLS FIRST) AS v,
             list(name ORDER BY person_id, name NULLS FIRST) AS n FROM c WHERE role = 'writer' GROUP BY 1)
SELECT f.id AS film_work_id, coalesce(a.v, []) AS actors, coalesce(a.n, []) AS actors_names,
       coalesce(w.v, []) AS writers, coalesce(w.n, []) AS writers_names
FROM films f LEFT JOIN a ON a.film_work_id = f.id LEFT JOIN w ON w.film_work_id = f.id
