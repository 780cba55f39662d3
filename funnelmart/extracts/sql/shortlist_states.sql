-- Each interactive packet's status in words.
SELECT id AS packet_id,
       CASE WHEN status_id = 1 THEN 'draft'
            WHEN status_id BETWEEN 2 AND 5 THEN if(job_id IS NULL, 'sent without a job', 'sent')
            WHEN status_id = 6 THEN 'withdrawn'
       END AS state
FROM interactive_packets
