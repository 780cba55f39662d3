-- One row per opportunity and geography row, with the inputs and the result of the maturity rules.
-- uses: opportunity_labels, active_engagements_at_creation
SELECT opportunityid, account_tier, active_engagements,
       coalesce(account_region, location_ori) AS region, location AS region_filled,
       if(location = '5.unlabeled', NULL, active_engagements >= coalesce(needed, 1))
           AS is_established
FROM opportunity_labels
JOIN active_engagements_at_creation USING (opportunityid)
LEFT JOIN opportunity_geo USING (opportunityid)
LEFT JOIN (VALUES ('1.Platinum', '1.Bay Area', 3), ('1.Platinum', '2.Rest of US', 3),
                  ('2.Gold', '1.Bay Area', 2), ('3.Silver', '1.Bay Area', 2),
                  ('2.Gold', '1.Rest of US', 2)
          ) AS thresholds(account_tier, location, needed) USING (account_tier, location)
