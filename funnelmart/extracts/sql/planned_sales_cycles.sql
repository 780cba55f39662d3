-- Whole days from creation to the planned close.
-- uses: live_opportunities
SELECT id AS opportunityid, date_sub('day', createddate, closedate) AS planned_days
FROM live_opportunities
