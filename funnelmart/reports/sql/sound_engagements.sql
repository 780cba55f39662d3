-- Engagements that don't end before they start, with their tier; an open one stops at infinity.
-- uses: engagement_intervals, opportunity_labels
SELECT e.*, coalesce(end_date, 'infinity') AS stop, account_tier
FROM engagement_intervals e
JOIN opportunity_labels USING (opportunityid)
WHERE stop >= start_date
