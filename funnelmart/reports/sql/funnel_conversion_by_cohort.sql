-- Funnel counts and rates by serve month and channel, with subtotals.
-- uses: distinct_pairs
SELECT serve_month, coalesce(channel, 'all') AS channel, count(*) AS served,
       sum(is_si)::BIGINT AS interviewed, sum(is_interview_rejection)::BIGINT AS rejected,
       sum(is_rc)::BIGINT AS chosen, sum(is_trial)::BIGINT AS trials,
       sum(is_start)::BIGINT AS starts, sum(is_complete)::BIGINT AS completed,
       interviewed / served AS interview_rate, chosen / nullif(interviewed, 0) AS chosen_rate,
       starts / nullif(chosen, 0) AS start_rate
FROM (SELECT *, date_trunc('month', serve_date)::DATE AS serve_month
      FROM distinct_pairs
      WHERE serve_date IS NOT NULL)
GROUP BY ROLLUP (serve_month, channel)
HAVING served > 0
