-- Every change to the status of a match, with what the new status means.
-- uses: interview_statuses
SELECT c.*,
       coalesce(c.old_value IN ('Draft', '1'), true) AS is_first_step,
       s.status IS NOT NULL AS is_interview,
       s.reject_type
FROM job_changes c
LEFT JOIN interview_statuses s ON s.status = c.new_value
WHERE c.changed_table = 'ms2_job_match' AND c.changed_column = 'jobMatchStatusId'
