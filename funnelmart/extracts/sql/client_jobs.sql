-- Jobs of named companies other than the house.
SELECT id AS job_id, company
FROM jobs
WHERE company <> 'Ourfirm' AND NOT contains(company, 'Ourfirm Generic')
