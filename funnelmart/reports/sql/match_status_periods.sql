-- The periods during which each match held each status.
-- uses: match_status_log
SELECT table_id AS match_id, row_number() OVER runs AS period_no, new_value AS status,
       time_changed AS valid_from, lead(time_changed) OVER runs AS valid_to
FROM (SELECT table_id, new_value, time_changed
      FROM match_status_log
      WHERE time_changed IS NOT NULL AND new_value IS NOT NULL
      QUALIFY new_value IS DISTINCT FROM
              lag(new_value) OVER (PARTITION BY table_id ORDER BY time_changed, new_value))
WINDOW runs AS (PARTITION BY table_id ORDER BY time_changed, new_value)
