-- The distinct job and developer pairs of live matches.
SELECT DISTINCT job_id, developer_id
FROM job_matches
WHERE is_deleted = 0 AND developer_id IS NOT NULL
