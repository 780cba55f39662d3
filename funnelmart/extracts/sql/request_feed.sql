-- Live requests in the shape of an event log.
-- uses: live_requests
SELECT ssir_id AS event_id, created_date AS ts, developer_id AS user_id,
       'interview_request' AS event_type
FROM live_requests
