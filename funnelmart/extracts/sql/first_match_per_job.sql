-- Each job's first live match per source.
-- uses: live_matches
SELECT job_id, source, min(created_ts) AS first_matched
FROM live_matches
GROUP BY job_id, source
