-- Each feed's rows per day, against the median of the seven previous dates of the same weekday.
WITH volumes AS (
    SELECT feed, time::DATE AS report_date, count(*) AS row_count
    FROM (SELECT 'job_changes.' || changed_table AS feed, time_changed AS time FROM job_changes
          UNION ALL SELECT 'job_matches', created_ts FROM job_matches
          UNION ALL SELECT 'jobs', created_date FROM jobs
          UNION ALL SELECT 'interactive_packets', created_date FROM interactive_packets
          UNION ALL SELECT 'interview_requests', created_date FROM interview_requests
          UNION ALL SELECT 'opportunities', createddate FROM opportunities
          UNION ALL SELECT 'opportunity_history', createddate FROM opportunity_history)
    WHERE time < TIMESTAMP '2025-01-01'
    GROUP BY ALL
), days AS (
    SELECT feed, report_date, coalesce(row_count, 0) AS row_count
    FROM (SELECT feed, unnest(generate_series(min(report_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE
                           AS report_date
          FROM volumes GROUP BY feed)
    LEFT JOIN volumes USING (feed, report_date)
), compared AS (
    SELECT *,
           (report_date - max(report_date) FILTER (row_count > 0)
                              OVER (PARTITION BY feed ORDER BY report_date))::BIGINT AS silent_days,
           CASE WHEN count(*) OVER weeks = 7 THEN quantile_disc(row_count, 0.5) OVER weeks END
               AS usual_count
    FROM days
    WINDOW weeks AS (PARTITION BY feed, dayofweek(report_date) ORDER BY report_date
                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN usual_count IS NULL OR usual_count < 10 THEN NULL
               WHEN row_count = 0 THEN 'silent'
               WHEN row_count < usual_count / 2 THEN 'low'
               WHEN row_count > usual_count * 2 THEN 'high'
               ELSE 'ok' END AS alert
FROM compared
