-- One event per sent interactive packet, logged send and listed developer.
-- uses: watched_changes
SELECT p.job_id, p.id AS packet_id, coalesce(c.time_changed, p.created_date) AS packet_sent_time,
       '2.new_packet' AS packet_type, d.developer_id,
       if(d.customer_feedback = 1, d.customer_feedback_last_updated, NULL) AS thumbs_up_date,
       if(d.customer_feedback IS NULL, NULL, d.customer_feedback_last_updated) AS feedback_date
FROM interactive_packets p
LEFT JOIN watched_changes c
       ON c.table_id = p.id AND c.changed_table = 'ms2_interactive_packet'
      AND c.changed_column = 'statusId' AND c.old_value IS DISTINCT FROM 'Draft'
      AND c.new_value IN ('2', '3', '4', '5')
LEFT JOIN packet_developers d ON d.packet_kind = 'interactive' AND d.packet_id = p.id
WHERE p.status_id BETWEEN 2 AND 5
