-- The typed leader ids of reportable opportunities.
-- uses: conformed_opportunities, excluded_opportunities
SELECT opportunityid, try_cast(vertical_eng_leader__c AS BIGINT) AS leader_id
FROM conformed_opportunities
ANTI JOIN excluded_opportunities USING (opportunityid)
