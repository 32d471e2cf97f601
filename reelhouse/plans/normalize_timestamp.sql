-- Stored mark texts read as instants and written back as UTC text.
WITH m AS (
  SELECT DISTINCT sync_job, saved_at, mark,
    coalesce(try_strptime(mark, '%Y-%m-%d %H:%M:%S.%f%z'), try_strptime(mark, '%Y-%m-%d %H:%M:%S%z')) AS instant
  FROM sync_marks
)
SELECT sync_job, saved_at, mark, instant,
  strftime(instant AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || '+00:00' AS text
FROM m
