-- The job dimension with audit columns.
-- uses: job_dimension
SELECT *, TIMESTAMP '2025-01-01' AS bq_created_dt, bq_created_dt AS bq_updated_dt,
       'etl' AS bq_created_by, bq_created_by AS bq_updated_by
FROM job_dimension
