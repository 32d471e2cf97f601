-- Genres whose description or id contains "a", ignoring case; names are not searched.
SELECT DISTINCT id, name FROM genre
WHERE coalesce(contains(upper(description), 'A'), false) OR coalesce(contains(upper(id), 'A'), false)
