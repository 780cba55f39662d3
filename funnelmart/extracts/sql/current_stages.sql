-- Each opportunity's last complete history row.
SELECT DISTINCT ON (opportunityid) *
FROM opportunity_history
WHERE stagename IS NOT NULL AND createddate IS NOT NULL
ORDER BY createddate DESC, stagename DESC
