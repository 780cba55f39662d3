-- Interview requests known not to be deleted.
SELECT id AS ssir_id, job_id, developer_id, created_date
FROM interview_requests
WHERE is_deleted = 0
