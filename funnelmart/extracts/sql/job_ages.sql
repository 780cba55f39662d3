-- Whole days that each live job has been open on 2025-01-01.
SELECT id AS job_id, TIMESTAMP '2025-01-01' AS as_of, date_sub('day', created_date, as_of) AS days
FROM jobs
WHERE is_deleted = 0
