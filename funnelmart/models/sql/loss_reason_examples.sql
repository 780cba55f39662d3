-- The rows, split and labels of the loss reason model.
-- uses: live_opportunities
SELECT id AS opportunityid,
       CASE WHEN opp_lost_reason__c IS NULL THEN 'unlabeled'
            WHEN createddate >= TIMESTAMP '2024-01-01' THEN 'test'
            ELSE 'train'
       END AS split,
       opp_lost_reason__c AS label
FROM live_opportunities
WHERE opp_lost_reason_elaboration__c <> ''
