-- The first live raw row of each opportunity.
SELECT DISTINCT ON (id) *
FROM opportunities
WHERE NOT isdeleted
ORDER BY createddate NULLS FIRST, COLUMNS(*) NULLS FIRST
