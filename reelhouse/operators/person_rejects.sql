-- People who cannot form a person document, with the reasons.
WITH p AS (SELECT DISTINCT * FROM person),
roles AS (SELECT DISTINCT person_id FROM person_film_work WHERE role IS NOT NULL),
e AS (
  SELECT p.id, p.full_name,
    list_filter([CASE WHEN r.person_id IS NULL THEN 'role_missing' END,
                 CASE WHEN p.full_name IS NULL THEN 'full_name_missing' END], lambda x: x IS NOT NULL) AS errors
  FROM p LEFT JOIN roles r ON r.person_id = p.id
)
SELECT * FROM e WHERE len(errors) > 0
