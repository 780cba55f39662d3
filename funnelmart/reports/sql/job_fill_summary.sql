-- Candidates and time until the first hire, for every live job.
-- uses: distinct_pairs
SELECT j.id AS job_id, count(p.developer_id) AS candidates,
       count(*) FILTER (is_served = 1) AS served, count(*) FILTER (is_si = 1) AS interviewed,
       count(*) FILTER (is_rc = 1) AS chosen, filled_at AS first_chosen_date,
       min(p.developer_id) FILTER (chosen_date = filled_at) AS first_developer_id,
       date_sub('day', j.created_date, filled_at) AS days_to_fill,
       if(filled_at IS NULL, NULL, count(*) FILTER (si_date <= filled_at)) AS interviews_to_fill
FROM jobs j
LEFT JOIN (SELECT *, min(chosen_date) OVER (PARTITION BY job_id) AS filled_at
           FROM distinct_pairs) p ON p.job_id = j.id
WHERE j.is_deleted = 0
GROUP BY j.id, j.created_date, filled_at
