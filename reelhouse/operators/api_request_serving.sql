-- Answers to every logged API call: pages of 50 films in id order and
-- single-film lookups by canonical id.
WITH films AS (SELECT id, row_number() OVER (ORDER BY id) AS pos FROM (SELECT DISTINCT id FROM film_work)),
pages AS (SELECT ((pos - 1) // 50) + 1 AS page, list(id ORDER BY pos) AS ids FROM films GROUP BY 1),
total AS (SELECT greatest(1, ceil((SELECT count(*) FROM films) / 50))::BIGINT AS pages),
r AS (SELECT DISTINCT * FROM api_requests),
lists AS (
  SELECT r.request_id,
    CASE WHEN r.page IS NULL THEN 1
         WHEN r.page = 'last' THEN (SELECT pages FROM total)
         WHEN regexp_matches(r.page, '^\s*\+?[0-9]+\s*$') AND length(ltrim(regexp_extract(r.page, '[0-9]+'), '0')) <= 18
           THEN regexp_extract(r.page, '[0-9]+')::BIGINT END AS asked
  FROM r WHERE endpoint = 'list'
),
resolved AS (
  SELECT request_id, CASE WHEN asked BETWEEN 1 AND (SELECT pages FROM total) THEN asked END AS page FROM lists
)
SELECT request_id, CASE WHEN page IS NULL THEN 404 ELSE 200 END::BIGINT AS status, page,
  coalesce((SELECT ids FROM pages p WHERE p.page = resolved.page), []) AS film_ids
FROM resolved
UNION ALL
SELECT request_id,
  CASE WHEN film_ref IN (SELECT id FROM films) AND regexp_matches(film_ref, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
       THEN 200 ELSE 404 END::BIGINT,
  NULL::BIGINT,
  CASE WHEN film_ref IN (SELECT id FROM films) AND regexp_matches(film_ref, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
       THEN [film_ref] ELSE [] END
FROM r WHERE endpoint = 'detail'
UNION ALL
SELECT request_id, 404::BIGINT, NULL::BIGINT, []::VARCHAR[] FROM r WHERE endpoint NOT IN ('list', 'detail')
