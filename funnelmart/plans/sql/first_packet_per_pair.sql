-- The first packet event of each pair.
-- uses: legacy_packet_sends, interactive_packet_sends
SELECT DISTINCT ON (job_id, developer_id) *
FROM (FROM legacy_packet_sends UNION ALL FROM interactive_packet_sends)
ORDER BY packet_sent_time NULLS FIRST, packet_id, packet_type,
         thumbs_up_date NULLS FIRST, feedback_date NULLS FIRST
