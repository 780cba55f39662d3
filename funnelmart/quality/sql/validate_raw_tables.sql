-- Rows, repeats, nulls and orphans for every column that points to another table.
WITH checked(checked_column, whole_row, value, has_parent) AS (
    SELECT 'job_changes.job_id', to_json(t), job_id::VARCHAR, job_id IN (SELECT id FROM jobs)
    FROM job_changes t
    UNION ALL
    SELECT 'job_matches.job_id', to_json(t), job_id, job_id IN (SELECT id FROM jobs)
    FROM job_matches t
    UNION ALL
    SELECT 'interactive_packets.job_id', to_json(t), job_id, job_id IN (SELECT id FROM jobs)
    FROM interactive_packets t
    UNION ALL
    SELECT 'interview_requests.job_id', to_json(t), job_id, job_id IN (SELECT id FROM jobs)
    FROM interview_requests t
    UNION ALL
    SELECT 'jobs.' || role, to_json(t), staff_id, staff_id IN (SELECT id FROM staff_users)
    FROM jobs t,
         LATERAL (VALUES ('vertical_eng_leader_id', vertical_eng_leader_id),
                         ('opportunity_owner_id', opportunity_owner_id),
                         ('talent_ops_id', talent_ops_id)) AS roles(role, staff_id)
    UNION ALL
    SELECT 'opportunities.accountid', to_json(t), accountid, accountid IN (SELECT id FROM accounts)
    FROM opportunities t
    UNION ALL
    SELECT 'opportunity_history.opportunityid', to_json(t), opportunityid,
           opportunityid IN (SELECT id FROM opportunities)
    FROM opportunity_history t
    UNION ALL
    SELECT 'opportunity_geo.opportunityid', to_json(t), opportunityid,
           opportunityid IN (SELECT id FROM opportunities)
    FROM opportunity_geo t
    UNION ALL
    SELECT 'packet_developers.packet_id', to_json(t), packet_id,
           packet_kind = 'legacy' AND packet_id IN (SELECT id FROM legacy_packets)
           OR packet_kind = 'interactive' AND packet_id IN (SELECT id FROM interactive_packets)
    FROM packet_developers t
)
SELECT checked_column, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) - count(value) AS null_rows, count(value) FILTER (NOT has_parent) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT has_parent) AS orphan_keys
FROM checked
GROUP BY checked_column
