-- The mark each sync job resumes from: its newest stored row, read with its
-- offset; a NULL or unreadable newest row means a full load.
WITH latest AS (
  SELECT sync_job, mark FROM (
    SELECT *, row_number() OVER (PARTITION BY sync_job ORDER BY saved_at DESC, mark DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM sync_marks)
  ) WHERE rn = 1
),
parsed AS (
  SELECT sync_job, coalesce(try_strptime(mark, '%Y-%m-%d %H:%M:%S.%f%z'), try_strptime(mark, '%Y-%m-%d %H:%M:%S%z')) AS mark
  FROM latest
)
SELECT sync_job, mark, mark IS NULL AS full_load FROM parsed
