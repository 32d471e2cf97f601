-- Stored rows and declared columns of the five tables.
SELECT 'film_work' AS "table", count(*) AS rows, 10::BIGINT AS columns FROM film_work
UNION ALL SELECT 'person', count(*), 4 FROM person
UNION ALL SELECT 'genre', count(*), 5 FROM genre
UNION ALL SELECT 'person_film_work', count(*), 5 FROM person_film_work
UNION ALL SELECT 'genre_film_work', count(*), 4 FROM genre_film_work
