-- Each pair's earliest known interview time from the log or its first request.
-- uses: first_logged_interview, eligible_requests
SELECT job_id, developer_id, min(interview_time) AS si_date,
       max(requested)::BIGINT AS is_selfserve_interview
FROM (SELECT job_id, developer_id, interview_time, 0 AS requested FROM first_logged_interview
      UNION ALL
      SELECT job_id, developer_id, ssir_date, 1
      FROM eligible_requests
      WHERE rn = 1 AND job_is_deleted = 0 AND developer_id IS NOT NULL)
GROUP BY job_id, developer_id
