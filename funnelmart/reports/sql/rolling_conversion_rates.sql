-- Conversion rates over a trailing 28 days, per tier and day.
-- uses: opportunity_value_mart
WITH deals AS (
    SELECT DISTINCT opportunityid, client_category, opportunity_created_date::DATE AS created_on,
           d07_ir, d14_resource_chosen
    FROM opportunity_value_mart
    WHERE opportunity_created_date IS NOT NULL
), calendar AS (
    SELECT client_category,
           unnest(generate_series(min(created_on), max(created_on), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM deals
    GROUP BY client_category
)
SELECT c.client_category, report_date, count(*) FILTER (created_on = report_date) AS created,
       count(created_on) AS created_28d, avg(d07_ir) AS d07_rate,
       avg(d14_resource_chosen) AS d14_rate
FROM calendar c
LEFT JOIN deals d
       ON d.client_category = c.client_category
      AND d.created_on BETWEEN c.report_date - 27 AND c.report_date
GROUP BY c.client_category, report_date
