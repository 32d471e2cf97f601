-- Answered single-film calls per month and genre name, NULL for films without a genre.
WITH calls AS (
  SELECT DISTINCT request_id, date_trunc('month', requested_at)::DATE AS month, film_ref AS id
  FROM api_requests
  WHERE endpoint = 'detail' AND film_ref IN (SELECT id FROM film_work)
    AND regexp_full_match(film_ref, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
),
named AS (SELECT DISTINCT l.film_work_id AS id, g.name AS genre FROM genre_film_work l JOIN genre g ON g.id = l.genre_id),
per_film AS (
  SELECT month, genre, id, count(*) AS requests FROM calls LEFT JOIN named USING (id) GROUP BY month, genre, id
)
SELECT month, genre, sum(requests)::BIGINT AS requests, count(*) AS films,
  first(id ORDER BY requests DESC, id) AS top_film
FROM per_film GROUP BY month, genre
