-- The sales table as of 2025-01-01.
-- uses: opportunity_scores, excluded_opportunities, job_dimension, conformed_opportunities
-- uses: opportunity_labels, opportunity_link_ids, lifecycle_dates, account_cohorts, outcome_flags
-- uses: opportunity_first_interview
SELECT opportunityid, k.job_id, opportunity_name, developer_name, dev_id, o.accountid, account,
       is_platinum, client_type, leadsource, region, region_filled, is_established, ms_job_link,
       ms_dev_link, lost_or_closed_date, lost_stage, isdeleted, curr_stage,
       opportunity_created_date, creation_month, project_start_date, history_start_date,
       complete_date, start_date, trial_date, signed_date, chosen_date, lost_date,
       sales_close_date, f.* EXCLUDE (opportunityid), lost_reason, lost_reason_elaboration,
       aborted_reason, aborted_reason_elaboration, ir_date, d07_ir, client_category, value,
       job_created_date, coalesce(j.vel, s.full_name) AS vel, ae, talent_ops, max_acceptable_rate
FROM opportunity_scores
JOIN conformed_opportunities o USING (opportunityid)
JOIN opportunity_labels USING (opportunityid)
JOIN opportunity_link_ids k USING (opportunityid)
JOIN lifecycle_dates USING (opportunityid)
JOIN account_cohorts USING (opportunityid)
JOIN outcome_flags f USING (opportunityid)
JOIN opportunity_first_interview USING (opportunityid)
LEFT JOIN job_dimension j ON j.job_id = k.job_id
LEFT JOIN staff_users s ON s.id = try_cast(o.vertical_eng_leader__c AS BIGINT)
WHERE opportunityid NOT IN (SELECT opportunityid FROM excluded_opportunities)
