-- Live jobs opened per month.
SELECT date_trunc('month', created_date)::DATE AS month, count(*) AS jobs
FROM jobs
WHERE is_deleted = 0
GROUP BY month
