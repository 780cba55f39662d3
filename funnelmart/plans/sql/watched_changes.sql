-- First-step status changes of matches and packets.
-- uses: interview_statuses
SELECT table_id, job_id, changed_table, changed_column, old_value, new_value, time_changed
FROM job_changes
WHERE changed_table IN ('ms2_interactive_packet', 'ms2_job_match')
  AND changed_column IN ('packetStatusName', 'statusId', 'jobMatchStatusId')
  AND coalesce(old_value IN ('Draft', '1'), true)
  AND (new_value IN ('2', '3', '4', '5', 'Sent', 'Accepted By Client')
       OR new_value IN (SELECT status FROM interview_statuses))
