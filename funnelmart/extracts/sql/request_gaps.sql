-- The previous request on the same job, and the hours since.
-- uses: live_requests
SELECT ssir_id, job_id, lag(ssir_id) OVER job AS previous_id,
       (epoch_us(created_date) - epoch_us(lag(created_date) OVER job)) / 3.6e9 AS gap_hours
FROM live_requests
WHERE job_id IS NOT NULL AND created_date IS NOT NULL
WINDOW job AS (PARTITION BY job_id ORDER BY created_date, ssir_id)
