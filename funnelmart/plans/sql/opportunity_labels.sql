-- Lead source, tier and region of each opportunity as reporting labels.
-- uses: live_opportunities, tier_labels
SELECT o.id AS opportunityid,
       if(o.leadsource = 'Existing Customer', 'existing', 'new') AS leadsource,
       coalesce(t.tier, '5.Unknown') AS account_tier,
       account_tier = '1.Platinum' AS is_platinum,
       if(a.region__c IS NULL, NULL, coalesce(r.label, '5.Error')) AS account_region
FROM live_opportunities o
LEFT JOIN accounts a ON a.id = o.accountid
LEFT JOIN tier_labels t ON t.category = a.customer_category__c
LEFT JOIN (VALUES
    ('Bay Area', '1.Bay Area'),
    ('Rest of US', '2.Rest of US'),
    ('Other top 30 per capita GDP Country. (Western Europe, Singapore, Australia, NZ, Japan, Canada etc.)',
     '3.Top 30 GDP'),
    ('Other country with lower per capita GDP', '4.Others')
) AS r(entered, label) ON r.entered = a.region__c
