-- Live requests per date.
-- uses: live_requests
SELECT created_date::DATE AS request_date, count(*) AS requests
FROM live_requests
GROUP BY request_date
