-- Kaplan-Meier survival of engagements per tier, censored at 2025-01-01.
-- uses: sound_engagements
WITH lengths AS (
    SELECT account_tier,
           date_sub('day', start_date, least(stop, TIMESTAMP '2025-01-01')) AS duration_days,
           stop <= TIMESTAMP '2025-01-01' AS has_ended
    FROM sound_engagements
    WHERE start_date < TIMESTAMP '2025-01-01'
), counted AS (
    SELECT account_tier, duration_days,
           sum(count(*)) OVER (PARTITION BY account_tier ORDER BY duration_days DESC)::BIGINT
               AS at_risk,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
    FROM lengths
    GROUP BY account_tier, duration_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY account_tier ORDER BY duration_days)
              AS survival
FROM counted
