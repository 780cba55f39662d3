-- The ten best places per role and quarter by engagements started.
-- uses: opportunity_value_mart
WITH credited AS (
    SELECT opportunityid, staff_role, date_trunc('quarter', start_date)::DATE AS start_quarter,
           staff_name, is_fire, max(value) AS best
    FROM opportunity_value_mart,
         LATERAL (VALUES ('vel', vel), ('ae', ae), ('talent_ops', talent_ops))
             AS roles(staff_role, staff_name)
    WHERE start_date IS NOT NULL AND staff_name IS NOT NULL
    GROUP BY ALL
)
SELECT staff_role, start_quarter, staff_name,
       rank() OVER (PARTITION BY staff_role, start_quarter ORDER BY count(*) DESC) AS place,
       count(*) AS starts, sum(is_fire)::BIGINT AS fires, coalesce(sum(best), 0) AS total_value
FROM credited
GROUP BY staff_role, start_quarter, staff_name
QUALIFY place <= 10
