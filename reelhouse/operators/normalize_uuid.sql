-- Canonical form of every detail call's raw id.
WITH r AS (SELECT DISTINCT request_id, film_ref FROM api_requests WHERE endpoint = 'detail'),
v AS (
  SELECT *,
    (regexp_matches(film_ref, '^\{?[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}?$')
     OR regexp_matches(film_ref, '^\{?[0-9a-fA-F]{32}\}?$'))
    AND (starts_with(film_ref, '{') = ends_with(film_ref, '}')) AS ok,
    regexp_replace(lower(film_ref), '[{}-]', '', 'g') AS h
  FROM r
)
SELECT request_id, film_ref,
  CASE WHEN ok THEN h[1:8] || '-' || h[9:12] || '-' || h[13:16] || '-' || h[17:20] || '-' || h[21:32] END AS canonical,
  coalesce(regexp_matches(film_ref, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'), false) AS url_valid
FROM v
