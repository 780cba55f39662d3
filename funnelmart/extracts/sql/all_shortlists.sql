-- Sent interactive and live legacy packets in one list.
-- uses: sent_shortlists
SELECT packet_id, 'interactive' AS packet_kind, job_id, created_date FROM sent_shortlists
UNION ALL
SELECT id, 'legacy', NULL, NULL FROM legacy_packets WHERE is_deleted = 0
