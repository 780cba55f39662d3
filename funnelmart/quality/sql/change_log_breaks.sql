-- Changes whose old value doesn't continue the field's previous new value.
SELECT *, lag(new_value) OVER field AS expected_value, lag(time_changed) OVER field AS previous_time
FROM (SELECT DISTINCT changed_table, table_id, changed_column, time_changed, old_value, new_value
      FROM job_changes
      WHERE time_changed IS NOT NULL)
WINDOW field AS (PARTITION BY changed_table, table_id, changed_column
                 ORDER BY time_changed, old_value NULLS FIRST, new_value NULLS FIRST)
QUALIFY previous_time IS NOT NULL AND old_value IS DISTINCT FROM expected_value
