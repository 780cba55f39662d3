-- The three most common reasons for failure per tier and stage.
-- uses: conformed_opportunities, opportunity_labels
WITH counted AS (
    SELECT account_tier, lost_stage,
           coalesce(nullif(lower(trim(given, ' ')), ''), 'not given') AS reason, count(*) AS losses
    FROM (SELECT *, if(curr_stage = 'Lost', lost_reason, aborted_reason) AS given
          FROM conformed_opportunities)
    JOIN opportunity_labels USING (opportunityid)
    WHERE curr_stage IN ('Lost', 'Project Aborted')
    GROUP BY ALL
)
SELECT account_tier, lost_stage, row_number() OVER (peers ORDER BY losses DESC, reason) AS place,
       reason, losses, losses / sum(losses) OVER peers AS share
FROM counted
WINDOW peers AS (PARTITION BY account_tier, lost_stage)
QUALIFY place <= 3
