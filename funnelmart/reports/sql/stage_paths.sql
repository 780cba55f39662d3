-- Every route through the stages, with its frequency and duration.
-- uses: stage_visits
SELECT stage_path, count(*) AS opportunities, count(*) / sum(count(*)) OVER () AS share,
       avg(days) AS mean_days
FROM (SELECT opportunityid, string_agg(stage, ' > ' ORDER BY entered_at, stage) AS stage_path
      FROM stage_visits
      GROUP BY opportunityid)
JOIN (SELECT opportunityid,
             (epoch_us(max(createddate)) - epoch_us(min(createddate))) / 8.64e10 AS days
      FROM opportunity_history
      WHERE stagename IS NOT NULL
      GROUP BY opportunityid) USING (opportunityid)
GROUP BY stage_path
