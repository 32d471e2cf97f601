-- People whose full name or id contains "ou", ignoring case.
SELECT DISTINCT id, full_name FROM person
WHERE coalesce(contains(upper(full_name), 'OU'), false) OR coalesce(contains(upper(id), 'OU'), false)
