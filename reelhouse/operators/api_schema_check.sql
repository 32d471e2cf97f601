-- Films whose API record breaks the response schema, with the page that lists them.
WITH fw AS (
  SELECT id, title, rating, type FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn FROM film_work
  ) WHERE rn = 1
),
nameless AS (
  SELECT DISTINCT l.film_work_id, l.role FROM person_film_work l JOIN person p ON p.id = l.person_id
  WHERE p.full_name IS NULL
),
checked AS (
  SELECT id, (row_number() OVER (ORDER BY id) + 49) // 50 AS page,
    list_filter([
      CASE WHEN NOT regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'id' END,
      CASE WHEN title IS NULL THEN 'title' END,
      CASE WHEN rating IS NULL OR rating = 0 THEN 'rating' END,
      CASE WHEN type IS NULL THEN 'type' END,
      CASE WHEN (id, 'actor') IN (SELECT (film_work_id, role) FROM nameless) THEN 'actors' END,
      CASE WHEN (id, 'director') IN (SELECT (film_work_id, role) FROM nameless) THEN 'directors' END,
      CASE WHEN (id, 'scenarist') IN (SELECT (film_work_id, role) FROM nameless) THEN 'writers' END
    ], lambda error: error IS NOT NULL) AS errors
  FROM fw
)
SELECT id, page, errors FROM checked WHERE len(errors) > 0
