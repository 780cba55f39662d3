-- The flow between stages, with the time spent before each move.
-- uses: stage_visits
SELECT stage, next_stage, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share,
       avg(days) AS mean_days, median(days) AS median_days
FROM stage_visits
GROUP BY stage, next_stage
