-- Each pair's earliest known contact.
-- uses: pair_contacts
SELECT job_id, developer_id, least(matched_at, requested_at) AS first_contact
FROM pair_contacts
