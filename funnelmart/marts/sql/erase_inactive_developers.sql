-- Developers without activity since the start of 2023 and without an open engagement.
-- uses: engagement_intervals
SELECT developer_id, max(time) AS last_activity,
       count(*) FILTER (kind = 'match') AS matches,
       count(*) FILTER (kind = 'request') AS requests,
       count(*) FILTER (kind = 'listing') AS listings,
       count(*) FILTER (kind = 'change') AS changes,
       count(*) FILTER (kind = 'opportunity') AS opportunities
FROM (SELECT developer_id, 'match' AS kind, created_ts AS time, false AS is_open FROM job_matches
      UNION ALL
      SELECT developer_id, 'request', created_date, false FROM interview_requests
      UNION ALL
      SELECT developer_id, 'listing', customer_feedback_last_updated, false FROM packet_developers
      UNION ALL
      SELECT m.developer_id, 'change', time_changed, false
      FROM job_changes JOIN job_matches m ON m.id = table_id
      WHERE changed_table = 'ms2_job_match' AND changed_column <> 'packetStatusName'
      UNION ALL
      SELECT try_cast(regexp_extract(matching_system_developer_link__c,
                                     '^(?:[^/]*//[^/]*)?[^0-9]*([0-9]*)', 1) AS BIGINT),
             'opportunity', greatest(createddate, closedate, project_start_date__c, date_lost__c),
             id IN (SELECT opportunityid FROM engagement_intervals WHERE end_date IS NULL)
      FROM opportunities)
WHERE developer_id IS NOT NULL
GROUP BY developer_id
HAVING last_activity < TIMESTAMP '2023-01-01' AND NOT bool_or(is_open)
