-- The end of each planned closing day.
-- uses: live_opportunities
SELECT id AS opportunityid, (closedate::DATE + 1)::TIMESTAMP AS overdue_from
FROM live_opportunities
