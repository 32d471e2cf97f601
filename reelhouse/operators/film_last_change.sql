-- Latest change among each film's existing people and genres.
WITH films AS (SELECT DISTINCT id FROM film_work),
p AS (SELECT DISTINCT id, modified FROM person),
g AS (SELECT DISTINCT id, modified FROM genre),
pm AS (SELECT l.film_work_id, max(p.modified) AS m FROM person_film_work l JOIN p ON p.id = l.person_id GROUP BY 1),
gm AS (SELECT l.film_work_id, max(g.modified) AS m FROM genre_film_work l JOIN g ON g.id = l.genre_id GROUP BY 1)
SELECT f.id AS film_work_id, pm.m AS person_modified, gm.m AS genre_modified
FROM films f LEFT JOIN pm ON pm.film_work_id = f.id LEFT JOIN gm ON gm.film_work_id = f.id
