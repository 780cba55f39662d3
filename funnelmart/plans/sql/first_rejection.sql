-- Each pair's first logged rejection.
-- uses: match_status_log
SELECT DISTINCT ON (c.job_id, m.developer_id)
       c.job_id, m.developer_id, c.time_changed AS reject_date, c.reject_type,
       1::BIGINT AS is_interview_rejection
FROM match_status_log c
LEFT JOIN job_matches m ON m.id = c.table_id
WHERE c.is_first_step AND c.reject_type IS NOT NULL
ORDER BY c.time_changed NULLS FIRST, c.reject_type
