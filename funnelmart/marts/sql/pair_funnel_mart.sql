-- The hiring funnel as of 2025-01-01.
-- uses: reconciled_pairs, preferred_match, pair_spine, merged_interviews, pair_outcomes
SELECT r.job_id, r.developer_id, m.confidence, m.created_ts AS mjm_create_ts, r.serve_type,
       s.packet_id, s.packet_sent_time, i.is_selfserve_interview, r.feedback_date, r.serve_date,
       r.si_date, r.reject_date, o.chosen_date, o.signed_date, o.trial_date, o.start_date,
       o.complete_date, o.lost_date, r.is_served, (r.si_date IS NOT NULL)::BIGINT AS is_si,
       r.is_interview_rejection, ifnull(o.is_rc, 0) AS is_rc, ifnull(o.is_trial, 0) AS is_trial,
       ifnull(o.is_start, 0) AS is_start, ifnull(o.is_complete, 0) AS is_complete,
       ifnull(o.is_lost, 0) AS is_lost, ifnull(o.is_fire, 0) AS is_fire,
       ifnull(o.is_trial_fail, 0) AS is_trial_fail,
       if(r.serve_type = '1.self-serve', is_si, 0) AS is_si_selfserve,
       if(r.serve_type = '1.self-serve', o.chosen_date IS NOT NULL, false)::BIGINT
           AS is_rc_selfserve,
       ifnull(o.engagement_days, 0) AS engagement_days, r.reject_type, o.lost_reason,
       o.aborted_reason, o.aborted_reason_elaboration, r.ssir_id,
       TIMESTAMP '2025-01-01' AS bq_created_dt, TIMESTAMP '2025-01-01' AS bq_updated_dt,
       'etl' AS bq_created_by, 'etl' AS bq_updated_by
FROM reconciled_pairs r
JOIN pair_spine s
  ON s.job_id = r.job_id AND s.developer_id IS NOT DISTINCT FROM r.developer_id
 AND s.ssir_id IS NOT DISTINCT FROM r.ssir_id
LEFT JOIN preferred_match m
       ON m.job_id = r.job_id AND m.developer_id IS NOT DISTINCT FROM r.developer_id
LEFT JOIN merged_interviews i ON i.job_id = r.job_id AND i.developer_id = r.developer_id
LEFT JOIN pair_outcomes o ON o.job_id = r.job_id AND o.dev_id = r.developer_id
