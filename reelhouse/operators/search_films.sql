-- Current films matching the search text  ou "ei" : both terms must occur,
-- ignoring case, in the title, the description or the id.
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
)
SELECT id, title FROM fw
WHERE (coalesce(contains(upper(title), 'OU'), false) OR coalesce(contains(upper(description), 'OU'), false)
       OR coalesce(contains(upper(id), 'OU'), false))
  AND (coalesce(contains(upper(title), 'EI'), false) OR coalesce(contains(upper(description), 'EI'), false)
       OR coalesce(contains(upper(id), 'EI'), false))
