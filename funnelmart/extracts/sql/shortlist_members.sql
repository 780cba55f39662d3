-- The developers on each packet, and empty packets once.
-- uses: all_shortlists
SELECT packet_id, packet_kind, developer_id
FROM all_shortlists
LEFT JOIN packet_developers USING (packet_id, packet_kind)
