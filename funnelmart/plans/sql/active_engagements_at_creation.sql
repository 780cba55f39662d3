-- The account's running engagements at each creation, counted one by one.
-- uses: conformed_opportunities, engagement_intervals
SELECT o.opportunityid,
       (SELECT count(*)
        FROM engagement_intervals e
        WHERE e.accountid = o.accountid
          AND e.start_date < o.opportunity_created_date
          AND coalesce(e.end_date, 'infinity') >= o.opportunity_created_date) AS active_engagements
FROM conformed_opportunities o
