-- The developer's running engagements at each creation, counted one by one.
-- uses: conformed_opportunities, opportunity_link_ids, engagement_intervals
SELECT o.opportunityid, k.dev_id, count(e.start_date) AS engagements
FROM conformed_opportunities o
JOIN opportunity_link_ids k USING (opportunityid)
LEFT JOIN (FROM engagement_intervals JOIN opportunity_link_ids USING (opportunityid)) e
       ON e.dev_id = k.dev_id AND e.start_date < o.opportunity_created_date
      AND coalesce(e.end_date, 'infinity') >= o.opportunity_created_date
GROUP BY o.opportunityid, k.dev_id
