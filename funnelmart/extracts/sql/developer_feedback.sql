-- Whether each listed developer was ever approved, and the latest feedback time.
SELECT developer_id, max(if(customer_feedback = 1, 1, 0))::BIGINT AS ever_approved,
       max(customer_feedback_last_updated) AS latest_feedback
FROM packet_developers
WHERE developer_id IS NOT NULL
GROUP BY developer_id
