-- Running engagements before and after each month with a start or an end, counted directly.
-- uses: sound_engagements, lifecycle_dates
WITH months AS (
    SELECT DISTINCT account_tier, date_trunc('month', unnest([start_date, end_date]))::DATE AS month
    FROM sound_engagements
)
SELECT account_tier, month, count(*) FILTER (e.start_date < month AND stop >= month) AS opening,
       count(*) FILTER (date_trunc('month', e.start_date) = month) AS started,
       count(*) FILTER (date_trunc('month', complete_date) = month) AS completed,
       count(*) FILTER (date_trunc('month', lost_date) = month) AS lost,
       opening + started - completed - lost AS closing
FROM months
JOIN sound_engagements e USING (account_tier)
JOIN lifecycle_dates USING (opportunityid)
WHERE month < DATE '2025-01-01'
GROUP BY account_tier, month
