-- Matches known not to be deleted.
SELECT * EXCLUDE (is_deleted) FROM job_matches WHERE is_deleted = 0
