-- For every logged non-blank film search, the current titles containing its
-- whole text, ignoring case.
WITH fw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM film_work)
  ) WHERE rn = 1
),
s AS (SELECT search_id, terms FROM admin_searches WHERE model = 'film_work' AND terms IS NOT NULL AND trim(terms) <> '')
SELECT s.search_id, (SELECT count(*) FROM fw WHERE contains(upper(fw.title), upper(s.terms))) AS matches FROM s
