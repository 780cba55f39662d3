-- Scored live matches without a developer or a time.
-- uses: live_matches
SELECT *
FROM live_matches
WHERE confidence IS NOT NULL AND (developer_id IS NULL OR created_ts IS NULL)
