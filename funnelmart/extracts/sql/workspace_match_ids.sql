-- The workspace match id as a number, where it is a whole one.
-- uses: live_opportunities
SELECT id AS opportunityid,
       try_cast(regexp_extract(workspace_match_id__c, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
           AS workspace_match_id
FROM live_opportunities
