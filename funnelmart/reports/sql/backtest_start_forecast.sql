-- The whole history seen afresh from each quarter's start, with chances by value iteration.
-- uses: opportunity_labels, excluded_opportunities
WITH RECURSIVE saved AS (
    SELECT opportunityid, account_tier, stagename AS stage, createddate,
           lag(stagename) OVER (PARTITION BY opportunityid ORDER BY createddate, stagename) AS before,
           CASE WHEN stagename IN ('Paying Customer', 'Project Successfully Completed') THEN 1
                WHEN stagename IN ('Lost', 'Project Aborted') THEN 0
           END AS settled
    FROM opportunity_history
    JOIN opportunity_labels USING (opportunityid)
    WHERE stagename IS NOT NULL AND createddate IS NOT NULL
), seen AS (
    SELECT *, createddate < cutoff AS is_past
    FROM saved, (SELECT unnest(generate_series(date_trunc('quarter', min(createddate)),
                                               TIMESTAMP '2024-10-01', INTERVAL 3 MONTH))::DATE
                 FROM saved) c(cutoff)
), stages AS (
    SELECT DISTINCT cutoff, account_tier, stage, settled FROM seen WHERE is_past
), flows AS MATERIALIZED (
    SELECT *, stage AS next_stage, 0 AS n FROM stages
    UNION ALL
    SELECT stages.*, seen.stage, count(*)
    FROM stages JOIN seen USING (cutoff, account_tier)
    WHERE is_past AND before = stages.stage AND before != seen.stage
    GROUP BY ALL
), chances AS (
    SELECT 0 AS step, cutoff, account_tier, stage, 0::DOUBLE AS chance FROM stages
    UNION ALL
    SELECT max(step) + 1, cutoff, account_tier, f.stage,
           coalesce(settled, sum(n * chance) / nullif(sum(n), 0), 0)
    FROM flows f JOIN chances c USING (cutoff, account_tier)
    WHERE c.stage = next_stage AND step < 1000
    GROUP BY cutoff, account_tier, f.stage, settled
), standing AS (
    SELECT cutoff, account_tier, opportunityid,
           last(stage ORDER BY createddate, stage) FILTER (is_past) AS held,
           first(settled ORDER BY createddate, stage) FILTER (NOT is_past AND settled IS NOT NULL)
               AS outcome
    FROM seen ANTI JOIN excluded_opportunities USING (opportunityid)
    GROUP BY cutoff, account_tier, opportunityid
)
SELECT cutoff, account_tier, stage, count(*) AS open_opportunities, count(outcome) AS decided,
       count(*) FILTER (outcome = 1) AS won, any_value(chance) AS predicted_rate,
       avg(outcome) AS actual_rate
FROM (SELECT *, held AS stage FROM standing)
JOIN stages USING (cutoff, account_tier, stage)
JOIN chances USING (cutoff, account_tier, stage)
WHERE settled IS NULL AND step = 1000
GROUP BY cutoff, account_tier, stage
