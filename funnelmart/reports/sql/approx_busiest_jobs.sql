-- Jobs with at least 0.2 percent of a month's change-log rows.
SELECT change_month, job_id, count(*) AS changes,
       sum(count(*)) OVER (PARTITION BY change_month)::BIGINT AS month_changes
FROM (SELECT job_id, date_trunc('month', time_changed)::DATE AS change_month FROM job_changes)
WHERE job_id IS NOT NULL AND change_month IS NOT NULL
GROUP BY change_month, job_id
QUALIFY 500 * changes >= month_changes
