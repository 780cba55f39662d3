-- Opportunities, starts and value for every subset of four dimensions.
-- uses: opportunity_scores, excluded_opportunities, account_cohorts, outcome_flags
WITH once_per_group AS (
    SELECT rolled_up, if(rolled_up & 8 = 0, c.creation_month, NULL) AS creation_month,
           if(rolled_up & 4 = 0, s.client_category, NULL) AS client_category,
           if(rolled_up & 2 = 0, s.region_filled, NULL) AS region_filled,
           if(rolled_up & 1 = 0, c.client_type, NULL) AS client_type,
           opportunityid, accountid, starts, max(value) AS best
    FROM (SELECT *, unnest(range(16)) AS rolled_up FROM opportunity_scores) s
    JOIN account_cohorts c USING (opportunityid)
    JOIN outcome_flags USING (opportunityid)
    ANTI JOIN excluded_opportunities USING (opportunityid)
    GROUP BY ALL
)
SELECT rolled_up, creation_month, client_category, region_filled, client_type,
       count(*) AS opportunities, count(*) FILTER (starts = 1) AS started,
       count(DISTINCT accountid) AS accounts, coalesce(sum(best), 0) AS total_value,
       coalesce(sum(best) FILTER (starts = 1), 0) AS started_value
FROM once_per_group
GROUP BY ALL
