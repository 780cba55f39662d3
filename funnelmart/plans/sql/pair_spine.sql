-- Every known pair, once per attributed request, with its first packet and rejection.
-- uses: preferred_match, lookback_attribution, merged_interviews
-- uses: first_packet_per_pair, first_rejection
WITH pairs AS (
    SELECT job_id, developer_id, bool_or(origin = 'match') AS has_match,
           bool_or(origin = 'outcome') AS has_outcome,
           bool_or(origin = 'interview') AS has_interview,
           if(has_match OR has_outcome, developer_id, NULL) AS attached_developer
    FROM (SELECT job_id, developer_id, 'match' AS origin FROM preferred_match
          UNION ALL SELECT job_id, dev_id, 'outcome' FROM lookback_attribution
          UNION ALL SELECT job_id, developer_id, 'interview' FROM merged_interviews)
    GROUP BY job_id, developer_id
)
SELECT s.job_id, s.developer_id, a.ssir_id, s.has_match, s.has_outcome, s.has_interview,
       p.packet_id, p.packet_type, p.packet_sent_time, p.thumbs_up_date, p.feedback_date,
       r.reject_date, r.reject_type
FROM pairs s
LEFT JOIN lookback_attribution a ON a.job_id = s.job_id AND a.dev_id = s.developer_id
LEFT JOIN first_packet_per_pair p ON p.job_id = s.job_id AND p.developer_id = s.attached_developer
LEFT JOIN first_rejection r ON r.job_id = s.job_id AND r.developer_id = s.attached_developer
