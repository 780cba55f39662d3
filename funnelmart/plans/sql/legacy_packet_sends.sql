-- One event per logged send of a live legacy packet and listed developer.
-- uses: watched_changes
SELECT c.job_id, c.table_id AS packet_id, c.time_changed AS packet_sent_time,
       '3.old_packet' AS packet_type, d.developer_id,
       NULL::TIMESTAMP AS thumbs_up_date, NULL::TIMESTAMP AS feedback_date
FROM watched_changes c
LEFT JOIN packet_developers d ON d.packet_kind = 'legacy' AND d.packet_id = c.table_id
WHERE c.changed_column = 'packetStatusName'
  AND c.old_value IS DISTINCT FROM '1'
  AND c.new_value IN ('Sent', 'Accepted By Client')
  AND c.table_id IN (SELECT id FROM legacy_packets WHERE is_deleted = 0)
