-- The value of each opportunity.
-- uses: scored_opportunities
SELECT opportunityid, region, region_filled, is_established, client_category, value
FROM scored_opportunities
