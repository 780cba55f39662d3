-- A display title per opportunity.
-- uses: conformed_opportunities
SELECT opportunityid, opportunity_address AS title FROM conformed_opportunities
