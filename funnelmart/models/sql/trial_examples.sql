-- The rows, split and labels of the trial model.
-- uses: live_opportunities
SELECT id AS opportunityid, if(createddate < TIMESTAMP '2024-01-01', 'train', 'test') AS split,
       EXISTS (FROM opportunity_history h
               WHERE h.opportunityid = o.id
                 AND h.stagename IN ('2 Week Trial Start', 'Paying Customer')
                 AND h.createddate <= o.createddate + INTERVAL 2160 HOUR)::BIGINT AS label
FROM live_opportunities o
WHERE createddate < TIMESTAMP '2024-10-01'
