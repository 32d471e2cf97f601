-- Rows removed and remaining per table when the feed's deletes of films,
-- people and genres cascade to their links.
WITH d AS (
  SELECT DISTINCT entity, lower(target_id) AS id FROM catalog_edits
  WHERE action = 'delete' AND entity IN ('film_work', 'person', 'genre') AND target_id IS NOT NULL
),
df AS (SELECT id FROM d WHERE entity = 'film_work'),
dp AS (SELECT id FROM d WHERE entity = 'person'),
dg AS (SELECT id FROM d WHERE entity = 'genre'),
t AS (
  SELECT 'film_work' AS "table", count(*) AS b, count(*) FILTER (WHERE id NOT IN (SELECT id FROM df)) AS r FROM film_work
  UNION ALL SELECT 'person', count(*), count(*) FILTER (WHERE id NOT IN (SELECT id FROM dp)) FROM person
  UNION ALL SELECT 'genre', count(*), count(*) FILTER (WHERE id NOT IN (SELECT id FROM dg)) FROM genre
  UNION ALL SELECT 'person_film_work', count(*), count(*) FILTER (
    WHERE (film_work_id IS NULL OR film_work_id NOT IN (SELECT id FROM df)) AND (person_id IS NULL OR person_id NOT IN (SELECT id FROM dp)))
    FROM person_film_work
  UNION ALL SELECT 'genre_film_work', count(*), count(*) FILTER (
    WHERE (film_work_id IS NULL OR film_work_id NOT IN (SELECT id FROM df)) AND (genre_id IS NULL OR genre_id NOT IN (SELECT id FROM dg)))
    FROM genre_film_work
)
SELECT "table", (b - r)::BIGINT AS removed, r::BIGINT AS remaining FROM t
