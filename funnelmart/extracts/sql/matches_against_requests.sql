-- Each pair's number of live matches and requests.
-- uses: pair_contacts
SELECT job_id, developer_id, matches, requests FROM pair_contacts
