-- Ids stored on more than one row, and link keys held by several link ids.
SELECT 'film_work' AS "table", 'id' AS kind, id AS key, count(*) AS rows FROM film_work GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person', 'id', id, count(*) FROM person GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre', 'id', id, count(*) FROM genre GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person_film_work', 'id', id, count(*) FROM person_film_work GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_film_work', 'id', id, count(*) FROM genre_film_work GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'genre_film_work', 'link', film_work_id || ':' || genre_id, count(DISTINCT id)
  FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(DISTINCT id) > 1
UNION ALL SELECT 'person_film_work', 'link', film_work_id || ':' || person_id || ':' || coalesce(role, ''), count(DISTINCT id)
  FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(DISTINCT id) > 1
