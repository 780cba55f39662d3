-- The rows, split and labels of the interview model.
-- uses: match_status_log
SELECT id AS match_id, if(created_ts < TIMESTAMP '2024-01-01', 'train', 'test') AS split,
       (id IN (SELECT table_id FROM match_status_log WHERE is_interview))::BIGINT AS label
FROM job_matches
WHERE is_deleted = 0 AND created_ts IS NOT NULL
