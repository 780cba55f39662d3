-- The whole change log.
SELECT * FROM job_changes
