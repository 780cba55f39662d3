-- Live requests with their pair's preferred match.
-- uses: live_requests, preferred_match
SELECT ssir_id, job_id, developer_id, match_id, source
FROM live_requests
LEFT JOIN preferred_match USING (job_id, developer_id)
