-- Located opportunities with their grid cell, their job's overrides and the resulting value.
-- uses: located_opportunities, opportunity_link_ids, job_dimension, value_grid
SELECT l.*, job_value, if_established, if_not,
       coalesce(job_tier, account_tier) AS client_category,
       coalesce(job_value, if(is_established, if_established, if_not)) AS value
FROM located_opportunities l
JOIN opportunity_link_ids USING (opportunityid)
LEFT JOIN job_dimension USING (job_id)
LEFT JOIN value_grid USING (region_filled, account_tier)
