-- The funnel reduced to one row per job and known developer.
-- uses: pair_funnel_mart
SELECT job_id, developer_id, coalesce(min(serve_type), 'none') AS channel,
       min(COLUMNS('_date$|_ts$')), max(COLUMNS('^is_'))
FROM pair_funnel_mart
WHERE developer_id IS NOT NULL
GROUP BY job_id, developer_id
