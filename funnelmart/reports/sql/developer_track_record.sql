-- Funnel counts per developer.
-- uses: distinct_pairs
SELECT developer_id, count(*) AS jobs, sum(is_served)::BIGINT AS served,
       sum(is_si)::BIGINT AS interviewed, sum(is_interview_rejection)::BIGINT AS rejected,
       sum(is_rc)::BIGINT AS chosen, sum(is_trial_fail)::BIGINT AS failed_trials,
       sum(is_start)::BIGINT AS starts, sum(is_fire)::BIGINT AS fires,
       sum(is_complete)::BIGINT AS completed, max(serve_date) AS last_served
FROM distinct_pairs
GROUP BY developer_id
