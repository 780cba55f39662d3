-- Pairs with rejections, none of them a first step.
-- uses: match_status_log
SELECT c.job_id, m.developer_id, count(*) AS rejections, min(c.time_changed) AS first_reject_date,
       bool_or(c.reject_type = 'hard') AS any_hard
FROM (SELECT DISTINCT * FROM match_status_log WHERE reject_type IS NOT NULL) c
JOIN job_matches m ON m.id = c.table_id
WHERE c.job_id IS NOT NULL AND m.developer_id IS NOT NULL
GROUP BY c.job_id, m.developer_id
HAVING NOT bool_or(c.is_first_step)
