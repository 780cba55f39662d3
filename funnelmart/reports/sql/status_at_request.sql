-- The latest status of the pair's matches at each live request.
-- uses: match_status_log
SELECT DISTINCT ON (r.id)
       r.id AS ssir_id, c.table_id AS match_id, c.new_value AS status, c.time_changed AS status_time
FROM interview_requests r
LEFT JOIN job_matches m USING (job_id, developer_id)
LEFT JOIN match_status_log c
       ON c.table_id = m.id AND c.new_value IS NOT NULL AND c.time_changed <= r.created_date
WHERE r.is_deleted = 0
ORDER BY c.time_changed DESC NULLS LAST, c.table_id DESC, c.new_value DESC
