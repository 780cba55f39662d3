-- Every match with its job's company.
SELECT m.*, j.company
FROM job_matches m
LEFT JOIN jobs j ON j.id = m.job_id
