-- The director name a film document shows: the director credit with the
-- greatest person id (then name), '' when the film has none.
WITH films AS (SELECT DISTINCT id FROM film_work),
p AS (SELECT DISTINCT id, full_name FROM person),
d AS (
  SELECT DISTINCT l.film_work_id, l.person_id, p.full_name
  FROM person_film_work l JOIN p ON p.id = l.person_id WHERE l.role = 'director'
),
last AS (
  SELECT film_work_id, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY film_work_id ORDER BY person_id DESC, full_name DESC NULLS LAST) AS rn FROM d
  ) WHERE rn = 1
)
SELECT f.id AS film_work_id, CASE WHEN l.film_work_id IS NULL THEN '' ELSE l.full_name END AS director
FROM films f LEFT JOIN last l ON l.film_work_id = f.id
