-- Links of the films on page 2 (positions 51-100 in id order) whose genre or person exists.
WITH films AS (SELECT id, row_number() OVER (ORDER BY id) AS pos FROM (SELECT DISTINCT id FROM film_work)),
chosen AS (SELECT id FROM films WHERE pos > 50 AND pos <= 100)
SELECT l.film_work_id, l.id AS link_id, 'genre' AS kind, g.id AS target_id, g.name AS label, NULL::VARCHAR AS role
FROM (SELECT DISTINCT * FROM genre_film_work) l JOIN (SELECT DISTINCT id, name FROM genre) g ON g.id = l.genre_id
WHERE l.film_work_id IN (SELECT id FROM chosen)
UNION ALL
SELECT l.film_work_id, l.id, 'credit', p.id, p.full_name, l.role
FROM (SELECT DISTINCT * FROM person_film_work) l JOIN (SELECT DISTINCT id, full_name FROM person) p ON p.id = l.person_id
WHERE l.film_work_id IN (SELECT id FROM chosen)
