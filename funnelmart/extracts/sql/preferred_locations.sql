-- One geography row per opportunity, preferring a location on the grid.
-- uses: value_grid
SELECT DISTINCT ON (opportunityid) *
FROM opportunity_geo
ORDER BY (location IN (SELECT region_filled FROM value_grid)) IS NOT TRUE,
         location NULLS FIRST, location_ori NULLS FIRST
