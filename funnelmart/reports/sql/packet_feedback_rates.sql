-- Answer and approval rates of interactive packets per recruiter and quarter.
SELECT j.talent_ops_id, date_trunc('quarter', p.created_date)::DATE AS packet_quarter,
       count(DISTINCT p.id) AS packets, count(DISTINCT listing) AS listings,
       count(DISTINCT listing) FILTER (customer_feedback IS NOT NULL) AS answered,
       count(DISTINCT listing) FILTER (customer_feedback = 1) AS thumbs_up,
       answered / nullif(listings, 0) AS answer_rate,
       thumbs_up / nullif(answered, 0) AS approval_rate
FROM interactive_packets p
LEFT JOIN jobs j ON j.id = p.job_id
LEFT JOIN (SELECT *, packet_id || '/' || developer_id AS listing FROM packet_developers) d
       ON d.packet_id = p.id AND d.packet_kind = 'interactive'
WHERE p.status_id BETWEEN 2 AND 5 AND p.created_date IS NOT NULL
GROUP BY j.talent_ops_id, packet_quarter
