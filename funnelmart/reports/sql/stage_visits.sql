-- Runs of consecutive history rows in the same stage.
SELECT opportunityid, stagename AS stage, createddate AS entered_at,
       lead(stagename) OVER runs AS next_stage,
       (epoch_us(lead(createddate) OVER runs) - epoch_us(createddate)) / 8.64e10 AS days
FROM (SELECT *
      FROM opportunity_history
      WHERE stagename IS NOT NULL AND createddate IS NOT NULL
      QUALIFY stagename IS DISTINCT FROM
              lag(stagename) OVER (PARTITION BY opportunityid ORDER BY createddate, stagename))
WINDOW runs AS (PARTITION BY opportunityid ORDER BY createddate, stagename)
