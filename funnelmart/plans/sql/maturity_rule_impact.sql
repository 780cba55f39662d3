-- Rows whose maturity changes once the two apparent typos in the thresholds are corrected.
-- uses: scored_opportunities
SELECT opportunityid, region_filled, account_tier, is_established AS old_established,
       CASE WHEN account_tier = '5.Unknown' THEN NULL
            WHEN account_tier <> '2.Gold' THEN is_established
            WHEN region_filled = '2.Rest of US' THEN active_engagements >= 2
            WHEN region_filled = '1.Rest of US' THEN active_engagements >= 1
            ELSE is_established
       END AS new_established,
       value AS old_value,
       coalesce(job_value, if(new_established, if_established, if_not)) AS new_value
FROM scored_opportunities
WHERE new_established IS DISTINCT FROM is_established
