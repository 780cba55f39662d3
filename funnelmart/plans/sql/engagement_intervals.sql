-- One interval per engagement that started.
-- uses: lifecycle_dates, conformed_opportunities
SELECT opportunityid, accountid, start_date, coalesce(complete_date, lost_date) AS end_date
FROM lifecycle_dates
JOIN conformed_opportunities USING (opportunityid)
WHERE start_date IS NOT NULL
