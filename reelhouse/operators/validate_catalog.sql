-- Catalog rows breaking a value rule, with the rules in order.
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
f AS (
  SELECT 'film_work' AS "table", id, list_filter([
    CASE WHEN rating < 0 OR rating > 100 THEN 'rating_range' END,
    CASE WHEN type IS NULL OR type NOT IN ('movie', 'tv_show') THEN 'type_enum' END,
    CASE WHEN length(certificate) > 512 THEN 'certificate_length' END,
    CASE WHEN creation_date IS NULL THEN 'creation_date_missing' END], lambda x: x IS NOT NULL) AS errors
  FROM fw
),
l AS (
  SELECT 'person_film_work', id, list_filter([
    CASE WHEN role IS NULL OR role NOT IN ('actor', 'director', 'scenarist') THEN 'role_enum' END], lambda x: x IS NOT NULL)
  FROM (SELECT DISTINCT * FROM person_film_work)
),
g AS (
  SELECT 'genre', id, list_filter([
    CASE WHEN name IS NULL OR regexp_matches(name, '^\s*$') THEN 'name_blank' END,
    CASE WHEN length(name) > 255 THEN 'name_length' END], lambda x: x IS NOT NULL)
  FROM (SELECT DISTINCT * FROM genre)
)
SELECT * FROM (SELECT * FROM f UNION ALL SELECT * FROM l UNION ALL SELECT * FROM g) WHERE len(errors) > 0
