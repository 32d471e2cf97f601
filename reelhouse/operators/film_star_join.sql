-- Every current film with each credit link paired with each genre link.
WITH fw AS (
  SELECT id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
p AS (SELECT DISTINCT id, full_name FROM person),
g AS (SELECT DISTINCT id, name FROM genre)
SELECT fw.id AS film_id, fw.title, l.id AS person_link_id, l.person_id, p.full_name AS person_name, l.role,
       gl.id AS genre_link_id, gl.genre_id, g.name AS genre_name
FROM fw
LEFT JOIN (SELECT DISTINCT * FROM person_film_work) l ON l.film_work_id = fw.id
LEFT JOIN p ON p.id = l.person_id
LEFT JOIN (SELECT DISTINCT * FROM genre_film_work) gl ON gl.film_work_id = fw.id
LEFT JOIN g ON g.id = gl.genre_id
