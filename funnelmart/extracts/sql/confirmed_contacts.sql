-- Each pair's earliest contact, if both kinds have a time.
-- uses: pair_contacts
SELECT job_id, developer_id,
       CASE WHEN matched_at <= requested_at THEN matched_at
            WHEN matched_at > requested_at THEN requested_at
       END AS first_contact
FROM pair_contacts
