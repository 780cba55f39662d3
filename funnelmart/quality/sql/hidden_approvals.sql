-- Pairs with a thumbs-up that their first packet event doesn't carry.
-- uses: pair_spine, interactive_packet_sends
SELECT DISTINCT ON (job_id, developer_id)
       job_id, developer_id, f.packet_id AS first_packet_id, s.packet_id AS approved_packet_id,
       s.thumbs_up_date
FROM pair_spine f
JOIN interactive_packet_sends s USING (job_id, developer_id)
WHERE f.packet_id IS NOT NULL AND f.thumbs_up_date IS NULL AND s.thumbs_up_date IS NOT NULL
ORDER BY s.thumbs_up_date, s.packet_id
