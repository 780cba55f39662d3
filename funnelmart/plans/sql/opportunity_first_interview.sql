-- The first interview on each opportunity's job, and whether it came within seven days.
-- uses: opportunity_link_ids, reconciled_pairs, lifecycle_dates, conformed_opportunities
SELECT opportunityid, job_id, coalesce(earliest, chosen_date) AS ir_date,
       ((ir_date < opportunity_created_date + INTERVAL 192 HOUR) IS TRUE)::BIGINT AS d07_ir
FROM opportunity_link_ids
JOIN lifecycle_dates USING (opportunityid)
JOIN conformed_opportunities USING (opportunityid)
LEFT JOIN (SELECT job_id, min(si_date) AS earliest FROM reconciled_pairs GROUP BY job_id)
    USING (job_id)
