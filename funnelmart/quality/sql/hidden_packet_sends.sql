-- Pairs whose only sends are filed under the legacy packets' own table.
-- uses: pair_spine
SELECT DISTINCT ON (c.job_id, d.developer_id)
       c.job_id, d.developer_id, p.id AS packet_id, c.time_changed AS packet_sent_time
FROM job_changes c
JOIN legacy_packets p ON p.id = c.table_id AND p.is_deleted = 0
JOIN packet_developers d ON d.packet_id = p.id AND d.packet_kind = 'legacy'
JOIN pair_spine f ON f.job_id = c.job_id AND f.developer_id = d.developer_id
WHERE c.changed_table = 'ms2_job_packet' AND c.changed_column = 'packetStatusName'
  AND coalesce(c.old_value, 'Draft') = 'Draft' AND c.new_value IN ('Sent', 'Accepted By Client')
  AND (f.has_match OR f.has_outcome) AND f.packet_id IS NULL
ORDER BY c.time_changed NULLS FIRST, p.id
