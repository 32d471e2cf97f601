-- One document per person with a role: the greatest role and its films.
WITH p AS (SELECT DISTINCT * FROM person),
films AS (SELECT DISTINCT id FROM film_work),
l AS (SELECT DISTINCT l.person_id, l.role, CASE WHEN f.id IS NOT NULL THEN l.film_work_id END AS film_id
      FROM person_film_work l LEFT JOIN films f ON f.id = l.film_work_id WHERE l.role IS NOT NULL),
best AS (SELECT person_id, max(role) AS role FROM l GROUP BY person_id)
SELECT p.id, p.full_name, best.role,
  coalesce((SELECT list(DISTINCT film_id ORDER BY film_id) FROM l
            WHERE l.person_id = p.id AND l.role = best.role AND film_id IS NOT NULL), []) AS film_ids
FROM p JOIN best ON best.person_id = p.id
