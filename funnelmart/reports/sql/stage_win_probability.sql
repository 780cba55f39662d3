-- The chance to win from each stage, by 500 steps of value iteration from zero.
-- uses: stage_visits, opportunity_labels
WITH RECURSIVE flows AS (
    SELECT account_tier, stage, next_stage, count(next_stage) AS n,
           CASE WHEN stage IN ('Paying Customer', 'Project Successfully Completed') THEN 1
                WHEN stage IN ('Lost', 'Project Aborted') THEN 0
           END::DOUBLE AS settled
    FROM stage_visits
    JOIN opportunity_labels USING (opportunityid)
    GROUP BY account_tier, stage, next_stage
), chances AS (
    SELECT DISTINCT 0 AS step, account_tier, stage, 0::BIGINT AS moves, 0::DOUBLE AS chance
    FROM flows
    UNION ALL
    SELECT max(c.step) + 1, f.account_tier, f.stage, sum(n),
           coalesce(f.settled, sum(n * c.chance) / nullif(sum(n), 0), 0)
    FROM flows f
    JOIN chances c ON c.account_tier = f.account_tier AND c.stage = coalesce(f.next_stage, f.stage)
    WHERE c.step < 500
    GROUP BY f.account_tier, f.stage, f.settled
)
SELECT account_tier, stage, moves, chance AS win_probability
FROM chances
WHERE step = 500
