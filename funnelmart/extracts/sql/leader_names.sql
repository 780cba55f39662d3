-- The leader whom the CRM names.
-- uses: leader_ids
SELECT opportunityid, full_name AS leader
FROM leader_ids
LEFT JOIN staff_users ON id = leader_id
