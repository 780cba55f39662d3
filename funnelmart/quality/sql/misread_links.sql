-- Opportunities whose links give other ids once the host name is skipped.
-- uses: conformed_opportunities, opportunity_link_ids
SELECT *, EXISTS (FROM job_matches m WHERE m.job_id = o.job_id AND m.developer_id = o.developer_id)
              AS has_match
FROM (SELECT opportunityid, k.job_id AS read_job_id, k.dev_id AS read_dev_id,
             try_cast(regexp_extract(ms_job_link, path_digits, 1) AS BIGINT) AS job_id,
             try_cast(regexp_extract(ms_dev_link, path_digits, 1) AS BIGINT) AS developer_id
      FROM (SELECT *, '^(?:[^/]*//[^/]*)?[^0-9]*([0-9]*)' AS path_digits
            FROM conformed_opportunities)
      JOIN opportunity_link_ids k USING (opportunityid)) o
WHERE job_id IS DISTINCT FROM read_job_id OR developer_id IS DISTINCT FROM read_dev_id
