-- First and last times of the stage milestones. An unknown time stands in as minus infinity.
-- uses: stage_transitions
WITH steps AS (
    SELECT opportunityid, tostage, modified_date,
           coalesce(modified_date, '-infinity') AS moment,
           CASE tostage WHEN 'Resource Chosen' THEN 1 WHEN 'Resource Choosen' THEN 1
                        WHEN 'Engagement Agreement Signed' THEN 2
                        WHEN '2 Week Trial Start' THEN 3 WHEN 'Paying Customer' THEN 4 ELSE 0
           END AS depth,
           coalesce(depth = 4 AND fromstage <> tostage, false) AS is_start
    FROM stage_transitions
)
SELECT opportunityid,
       nullif(min(moment) FILTER (depth >= 1), '-infinity') AS h_chosen,
       nullif(min(moment) FILTER (depth >= 2), '-infinity') AS h_signed,
       nullif(min(moment) FILTER (depth >= 3), '-infinity') AS h_trial,
       nullif(min(moment) FILTER (is_start), '-infinity') AS h_start,
       max(modified_date) FILTER (tostage = 'Project Successfully Completed') AS h_complete,
       max(modified_date) FILTER (tostage IN ('Lost', 'Project Aborted')) AS h_lost,
       max(depth) >= 3 AS reached_trial,
       bool_or(is_start) AS reached_start
FROM steps
GROUP BY opportunityid
