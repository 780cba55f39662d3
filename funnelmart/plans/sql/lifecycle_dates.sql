-- Entered dates reconciled with the stage history.
-- uses: conformed_opportunities, stage_milestones
WITH known AS (
    SELECT *, lost_or_closed_date AS closed,
           curr_stage = 'Project Successfully Completed' AS completed,
           if(reached_trial, coalesce(project_start_date, h_trial), NULL) AS trial,
           coalesce(h_chosen, trial) AS chosen
    FROM conformed_opportunities
    LEFT JOIN stage_milestones USING (opportunityid)
)
SELECT opportunityid, chosen AS chosen_date, coalesce(h_signed, trial) AS signed_date,
       trial AS trial_date,
       if(reached_start, coalesce(project_start_date, h_start), NULL) AS start_date,
       CASE WHEN h_start >= opportunity_created_date THEN h_start
            WHEN h_start < opportunity_created_date THEN opportunity_created_date
       END AS history_start_date,
       CASE WHEN completed IS NOT TRUE THEN NULL
            WHEN closed > h_start THEN closed
            WHEN closed IS NULL OR closed < h_start THEN h_complete
       END AS complete_date,
       if(NOT completed
          AND (curr_stage IN ('Lost', 'Project Aborted') OR chosen IS NULL OR closed > chosen),
          closed, NULL) AS lost_date
FROM known
