-- Page 2 (rows 101-200) of the film listing searched for "ou", movies only,
-- best rated first (NULL last), ties by id descending.
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
hits AS (
  SELECT * FROM fw
  WHERE (coalesce(contains(upper(title), 'OU'), false) OR coalesce(contains(upper(description), 'OU'), false)
         OR coalesce(contains(upper(id), 'OU'), false))
    AND type = 'movie'
),
ranked AS (SELECT *, row_number() OVER (ORDER BY rating DESC NULLS LAST, id DESC) AS position FROM hits)
SELECT position, id, title, type, creation_date, rating,
  (SELECT count(*) FROM hits) AS filtered, (SELECT count(*) FROM fw) AS total
FROM ranked WHERE position > 100 AND position <= 200
