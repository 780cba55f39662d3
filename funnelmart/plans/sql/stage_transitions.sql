-- Distinct steps from each saved stage to the next.
SELECT DISTINCT opportunityid, createddate AS modified_date,
       lag(stagename) OVER saves AS fromstage, stagename AS tostage
FROM opportunity_history
WINDOW saves AS (PARTITION BY opportunityid ORDER BY createddate NULLS FIRST, stagename NULLS FIRST)
