-- Jobs with their recoded tier and three staff names.
-- uses: tier_labels
SELECT j.id AS job_id, j.created_date AS job_created_date, j.job_value,
       (SELECT tier FROM tier_labels WHERE category = j.customer_category) AS job_tier,
       j.max_acceptable_rate,
       (SELECT full_name FROM staff_users s WHERE s.id = j.vertical_eng_leader_id) AS vel,
       (SELECT full_name FROM staff_users s WHERE s.id = j.opportunity_owner_id) AS ae,
       (SELECT full_name FROM staff_users s WHERE s.id = j.talent_ops_id) AS talent_ops
FROM jobs j
