-- The counts by which accounts are segmented.
-- uses: conformed_opportunities, outcome_flags
SELECT accountid, count(*) AS opportunities, sum(trials)::BIGINT AS trials,
       sum(starts)::BIGINT AS starts, sum(is_lost)::BIGINT AS losses
FROM conformed_opportunities
JOIN outcome_flags USING (opportunityid)
WHERE accountid IS NOT NULL
GROUP BY accountid
