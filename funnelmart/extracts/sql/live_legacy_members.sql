-- Members of live legacy packets.
SELECT packet_id, developer_id
FROM packet_developers
WHERE packet_kind = 'legacy' AND packet_id IN (SELECT id FROM legacy_packets WHERE is_deleted = 0)
