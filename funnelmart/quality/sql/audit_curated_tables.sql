-- Every row of the two curated tables against each of its table's checks.
-- uses: pair_funnel_mart, opportunity_value_mart
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY job_id, developer_id) AS repeats,
           [step FOR step IN [serve_date, si_date, chosen_date, signed_date, trial_date, start_date]
            IF step IS NOT NULL] AS steps
    FROM pair_funnel_mart
), sales AS (
    SELECT *, count(*) OVER (PARTITION BY opportunityid) AS repeats,
           EXISTS (FROM pairs p WHERE p.job_id = v.job_id AND p.developer_id = v.dev_id) AS in_funnel
    FROM opportunity_value_mart v
), failures AS (
    SELECT check_name, [job_id, developer_id]::VARCHAR AS entity
    FROM pairs, LATERAL (VALUES
        ('repeated_pair', repeats > 1),
        ('no_developer', developer_id IS NULL),
        ('served_without_date', is_served = 1 AND serve_date IS NULL),
        ('complete_and_lost', is_complete = 1 AND is_lost = 1),
        ('steps_out_of_order', steps != list_sort(steps))) c(check_name, fails)
    WHERE fails
    UNION ALL
    SELECT check_name, opportunityid
    FROM sales, LATERAL (VALUES
        ('repeated_opportunity', repeats > 1),
        ('no_value', value IS NULL),
        ('negative_duration', engagement_days < 0),
        ('hire_outside_funnel', resource_chosen = 1 AND NOT in_funnel)) c(check_name, fails)
    WHERE fails
), checks AS (
    SELECT unnest(['repeated_pair', 'no_developer', 'served_without_date', 'complete_and_lost',
                   'steps_out_of_order']) AS check_name,
           'job_dev_pairs' AS table_name, (SELECT count(*) FROM pairs) AS row_count
    UNION ALL
    SELECT unnest(['repeated_opportunity', 'no_value', 'negative_duration', 'hire_outside_funnel']),
           'opportunity_value', (SELECT count(*) FROM sales)
)
SELECT checks.*, count(entity) AS failed_rows, count(DISTINCT entity) AS failed_entities
FROM checks LEFT JOIN failures USING (check_name)
GROUP BY ALL
