-- Each pair's live matches and requests, with the first time of each.
-- uses: live_matches, live_requests
SELECT job_id, developer_id, count(id) AS matches, count(ssir_id) AS requests,
       min(created_ts) AS matched_at, min(created_date) AS requested_at
FROM (FROM live_matches UNION ALL BY NAME FROM live_requests)
WHERE job_id IS NOT NULL AND developer_id IS NOT NULL
GROUP BY job_id, developer_id
