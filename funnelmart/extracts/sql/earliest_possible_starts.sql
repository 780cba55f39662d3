-- The later of the entered start and the creation, if both are known.
-- uses: live_opportunities
SELECT id AS opportunityid,
       CASE WHEN project_start_date__c >= createddate THEN project_start_date__c
            WHEN project_start_date__c < createddate THEN createddate
       END AS possible_start
FROM live_opportunities
