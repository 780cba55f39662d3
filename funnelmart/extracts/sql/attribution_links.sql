-- Links from hires to earlier requests, with the job of the request.
-- uses: lookback_attribution
SELECT a.job_id, a.dev_id AS developer_id, a.ssir_id, a.ssir_date, r.job_id AS origin_job_id
FROM lookback_attribution a
JOIN interview_requests r ON r.id = a.ssir_id
