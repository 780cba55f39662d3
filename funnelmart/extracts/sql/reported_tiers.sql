-- Job tier, account tier and the one that is reported.
-- uses: opportunity_labels, opportunity_link_ids, job_dimension
SELECT opportunityid, job_tier, account_tier, ifnull(job_tier, account_tier) AS client_category
FROM opportunity_labels
JOIN opportunity_link_ids USING (opportunityid)
LEFT JOIN job_dimension USING (job_id)
