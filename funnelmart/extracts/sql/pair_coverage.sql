-- Pairs per combination of sources.
-- uses: pair_contacts, opportunity_link_ids
SELECT (matches > 0) IS TRUE AS in_matches, (requests > 0) IS TRUE AS in_requests,
       sold IS NOT NULL AS in_opportunities, count(*) AS pairs
FROM pair_contacts
FULL JOIN (SELECT DISTINCT job_id, dev_id AS developer_id, true AS sold
           FROM opportunity_link_ids
           WHERE job_id IS NOT NULL AND dev_id IS NOT NULL) USING (job_id, developer_id)
GROUP BY ALL
