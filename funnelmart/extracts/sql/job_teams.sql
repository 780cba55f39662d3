-- Jobs per team of three staff members.
-- uses: job_dimension
SELECT vel, ae, talent_ops, count(*) AS jobs
FROM job_dimension
GROUP BY vel, ae, talent_ops
