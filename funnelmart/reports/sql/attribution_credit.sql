-- First-touch, last-touch and linear credit per job on which requests were made.
-- uses: lookback_attribution
SELECT origin_job_id, count(DISTINCT (job_id, dev_id)) AS outcomes,
       count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touches) AS last_touch,
       sum(1 / touches) AS linear_credit
FROM (SELECT a.job_id, a.dev_id, r.job_id AS origin_job_id, count(*) OVER hire AS touches,
             row_number() OVER (hire ORDER BY a.ssir_date, a.ssir_id) AS place
      FROM lookback_attribution a
      JOIN interview_requests r ON r.id = a.ssir_id
      WINDOW hire AS (PARTITION BY a.job_id, a.dev_id))
GROUP BY origin_job_id
