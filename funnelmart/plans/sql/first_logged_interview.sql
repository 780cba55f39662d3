-- When each pair first reached an interview status; an unknown time counts as earliest.
-- uses: match_status_log
SELECT m.job_id, m.developer_id,
       CASE WHEN count(c.time_changed) = count(*) THEN min(c.time_changed) END AS interview_time
FROM match_status_log c
JOIN job_matches m ON m.id = c.table_id
WHERE c.is_first_step AND c.is_interview AND m.is_deleted = 0 AND m.developer_id IS NOT NULL
GROUP BY m.job_id, m.developer_id
