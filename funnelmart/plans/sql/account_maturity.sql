-- Locations and maturity of each opportunity.
-- uses: located_opportunities
SELECT opportunityid, region, region_filled, is_established
FROM located_opportunities
