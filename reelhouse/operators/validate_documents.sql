-- Documents of the three indexes that break a field rule.
WITH fw AS (
  SELECT id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
p AS (SELECT DISTINCT * FROM person),
d AS (SELECT DISTINCT l.film_work_id, l.person_id, p.full_name
      FROM person_film_work l JOIN p ON p.id = l.person_id WHERE l.role = 'director'),
last AS (
  SELECT film_work_id, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY film_work_id ORDER BY person_id DESC, full_name DESC NULLS LAST) AS rn FROM d
  ) WHERE rn = 1
),
movies AS (
  SELECT 'movies' AS "index", fw.id, NULL::VARCHAR AS role, list_filter([
    CASE WHEN NOT regexp_full_match(fw.id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'id_not_uuid' END,
    CASE WHEN fw.title IS NULL THEN 'title_missing' END,
    CASE WHEN last.film_work_id IS NOT NULL AND last.full_name IS NULL THEN 'director_missing' END], lambda x: x IS NOT NULL) AS errors
  FROM fw LEFT JOIN last ON last.film_work_id = fw.id
),
people AS (
  SELECT 'person', id, role, list_filter([
    CASE WHEN NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'id_not_uuid' END,
    CASE WHEN full_name IS NULL THEN 'full_name_missing' END,
    CASE WHEN role IS NULL THEN 'role_missing' END], lambda x: x IS NOT NULL)
  FROM (SELECT DISTINCT p.id, l.role, p.full_name FROM p LEFT JOIN person_film_work l ON l.person_id = p.id)
),
genres AS (
  SELECT 'genre', id, NULL::VARCHAR, list_filter([
    CASE WHEN NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'id_not_uuid' END,
    CASE WHEN name IS NULL THEN 'name_missing' END], lambda x: x IS NOT NULL)
  FROM (SELECT DISTINCT id, name FROM genre)
)
SELECT * FROM (SELECT * FROM movies UNION ALL SELECT * FROM people UNION ALL SELECT * FROM genres) WHERE len(errors) > 0
