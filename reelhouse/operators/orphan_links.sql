-- Links whose film, person or genre does not exist.
WITH c AS (
  SELECT DISTINCT l.id,
    list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id) THEN 'film' END,
                 CASE WHEN NOT EXISTS (SELECT 1 FROM person p WHERE p.id = l.person_id) THEN 'person' END],
                lambda x: x IS NOT NULL) AS missing
  FROM person_film_work l
),
g AS (
  SELECT DISTINCT l.id,
    list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id) THEN 'film' END,
                 CASE WHEN NOT EXISTS (SELECT 1 FROM genre g WHERE g.id = l.genre_id) THEN 'genre' END],
                lambda x: x IS NOT NULL) AS missing
  FROM genre_film_work l
)
SELECT 'person_film_work' AS "table", id, missing FROM c WHERE len(missing) > 0
UNION ALL SELECT 'genre_film_work', id, missing FROM g WHERE len(missing) > 0
