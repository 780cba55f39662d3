-- Each listing's feedback as flags.
SELECT packet_id, packet_kind, developer_id, (customer_feedback IS NOT NULL)::BIGINT AS answered,
       if(customer_feedback = 1, 1, 0)::BIGINT AS thumbs_up, customer_feedback = 1 AS is_approved
FROM packet_developers
