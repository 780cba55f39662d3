-- Opportunities whose stage, dates and history disagree.
-- uses: conformed_opportunities, lifecycle_dates
SELECT opportunityid, anomaly, curr_stage, history_stage
FROM conformed_opportunities
JOIN lifecycle_dates USING (opportunityid)
LEFT JOIN (SELECT opportunityid, last(stagename ORDER BY createddate, stagename) AS history_stage
           FROM opportunity_history
           WHERE stagename IS NOT NULL AND createddate IS NOT NULL
           GROUP BY opportunityid) USING (opportunityid),
LATERAL (VALUES
    ('lost_without_date', curr_stage IN ('Lost', 'Project Aborted') AND lost_date IS NULL),
    ('completed_without_date',
     curr_stage = 'Project Successfully Completed' AND complete_date IS NULL),
    ('starts_before_creation', start_date < opportunity_created_date),
    ('ends_before_start', complete_date < start_date OR lost_date < start_date),
    ('no_history', history_stage IS NULL),
    ('stage_mismatch', history_stage IS NOT NULL AND curr_stage IS DISTINCT FROM history_stage)
) AS tests(anomaly, applies)
WHERE applies
