-- Distinct existing film ids per person and role; a person without links
-- gives one row with NULL role.
WITH p AS (SELECT DISTINCT * FROM person),
films AS (SELECT DISTINCT id FROM film_work),
l AS (SELECT DISTINCT l.person_id, l.role, CASE WHEN f.id IS NOT NULL THEN l.film_work_id END AS film_id
      FROM person_film_work l LEFT JOIN films f ON f.id = l.film_work_id),
per AS (SELECT person_id, role, list(DISTINCT film_id ORDER BY film_id) FILTER (WHERE film_id IS NOT NULL) AS film_ids
        FROM l GROUP BY person_id, role)
SELECT p.id, per.role, p.full_name, coalesce(per.film_ids, []) AS film_ids, p.modified
FROM p LEFT JOIN per ON per.person_id = p.id
