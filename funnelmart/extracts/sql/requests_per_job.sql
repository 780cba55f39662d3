-- Live requests that name a developer, for every job.
-- uses: live_requests
SELECT j.id AS job_id, count(r.developer_id) AS requests
FROM jobs j
LEFT JOIN live_requests r ON r.job_id = j.id
GROUP BY j.id
