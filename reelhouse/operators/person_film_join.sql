-- Every person with each of their credit links and the linked film's current title.
WITH fw AS (
  SELECT id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
)
SELECT p.id AS person_id, p.full_name, l.id AS link_id, l.role, fw.id AS film_id, fw.title
FROM (SELECT DISTINCT * FROM person) p
LEFT JOIN (SELECT DISTINCT * FROM person_film_work) l ON l.person_id = p.id
LEFT JOIN fw ON fw.id = l.film_work_id
