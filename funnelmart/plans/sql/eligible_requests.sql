-- Live requests on clients' jobs, numbered within each pair.
SELECT r.id AS ssir_id, r.job_id, r.developer_id, j.company, lower(j.company) AS company_lower,
       r.created_date AS ssir_date, j.is_deleted AS job_is_deleted,
       row_number() OVER (PARTITION BY r.job_id, r.developer_id
                          ORDER BY r.created_date NULLS FIRST, r.id) AS rn
FROM interview_requests r
JOIN jobs j ON j.id = r.job_id
WHERE r.is_deleted = 0 AND j.company <> 'Ourfirm' AND NOT contains(j.company, 'Ourfirm Generic')
