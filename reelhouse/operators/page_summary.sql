-- Envelope numbers of page 2 of the film list (50 per page).
WITH c AS (SELECT count(DISTINCT id) AS n FROM film_work),
e AS (SELECT n, greatest(1, ceil(n / 50))::BIGINT AS pages FROM c)
SELECT n AS count, pages AS total_pages, 1::BIGINT AS prev, CASE WHEN 2 < pages THEN 3 END::BIGINT AS next
FROM e WHERE 2 <= pages
