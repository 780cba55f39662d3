-- The stamped job dimension, unchanged by being stored.
-- uses: stamped_job_dimension
SELECT * FROM stamped_job_dimension
