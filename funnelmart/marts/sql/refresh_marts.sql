-- The two curated tables side by side, per job.
-- uses: pair_funnel_mart, opportunity_value_mart
SELECT coalesce(p.job_id, v.job_id) AS job_id, coalesce(p.n, 0) AS pair_rows,
       coalesce(v.n, 0) AS opportunity_rows, first_si_date, first_ir_date, total_value
FROM (SELECT job_id, count(*) AS n, min(si_date) AS first_si_date
      FROM pair_funnel_mart GROUP BY job_id) p
FULL JOIN (SELECT job_id, count(*) AS n, min(ir_date) AS first_ir_date, sum(value) AS total_value
           FROM opportunity_value_mart GROUP BY job_id) v
       ON p.job_id IS NOT DISTINCT FROM v.job_id
