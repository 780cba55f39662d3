-- Live requests with their job's tier and rate limit.
-- uses: live_requests, job_dimension
SELECT ssir_id, job_id, job_tier, max_acceptable_rate
FROM live_requests
JOIN job_dimension USING (job_id)
