-- Each pair's channel, serve time, interview time and standing rejection.
-- uses: pair_spine, preferred_match, merged_interviews, lookback_attribution
WITH facts AS (
    SELECT s.*, m.created_ts, a.chosen_date IS NULL AS unchosen,
           (m.source = 'self-serve' OR i.is_selfserve_interview = 1 OR s.ssir_id IS NOT NULL)
               IS TRUE AS self_serve,
           coalesce(least(i.si_date, s.thumbs_up_date), a.ssir_date, a.chosen_date) AS interviewed
    FROM pair_spine s
    LEFT JOIN merged_interviews i USING (job_id, developer_id)
    LEFT JOIN preferred_match m
           ON m.job_id = s.job_id AND m.developer_id IS NOT DISTINCT FROM s.developer_id
    LEFT JOIN lookback_attribution a
           ON a.job_id = s.job_id AND a.dev_id = s.developer_id
          AND a.ssir_id IS NOT DISTINCT FROM s.ssir_id
)
SELECT job_id, developer_id, ssir_id, if(self_serve, '1.self-serve', packet_type) AS serve_type,
       interviewed AS si_date, coalesce(feedback_date, interviewed) AS feedback_date,
       CASE WHEN NOT self_serve THEN coalesce(packet_sent_time, interviewed)
            WHEN created_ts < interviewed THEN created_ts
            ELSE interviewed
       END AS serve_date,
       (serve_date IS NOT NULL OR self_serve AND created_ts IS NOT NULL)::BIGINT AS is_served,
       if(unchosen, reject_date, NULL) AS reject_date,
       if(unchosen, reject_type, NULL) AS reject_type,
       (unchosen AND facts.reject_type IS NOT NULL)::BIGINT AS is_interview_rejection
FROM facts
