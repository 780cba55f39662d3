-- Opportunities, other than lost ones, without a margin.
-- uses: live_opportunities
SELECT id AS opportunityid, stagename AS curr_stage, customer_bill_rate__c AS bill_rate,
       cost_per_hour__c AS cost_rate
FROM live_opportunities
WHERE stagename <> 'Lost' AND (bill_rate <= 0 OR cost_rate >= bill_rate)
