-- Interactive packets that went to the client.
SELECT id AS packet_id, job_id, status_id, created_date
FROM interactive_packets
WHERE status_id BETWEEN 2 AND 5
