-- Each self-serve match against the other matches of its job tier and tenth of confidence.
-- uses: distinct_pairs, preferred_match, job_dimension
WITH compared AS (
    SELECT coalesce(j.job_tier, '5.Unknown') AS tier, step, reached,
           source IS NOT DISTINCT FROM 'self-serve' AS self_serve,
           avg(if(self_serve, NULL, reached)) OVER (
               PARTITION BY tier, step,
                            if(confidence BETWEEN 0 AND 1, least(floor(confidence * 10), 9), NULL)
           ) AS expected
    FROM distinct_pairs
    JOIN preferred_match USING (job_id, developer_id)
    LEFT JOIN job_dimension j USING (job_id),
    LATERAL (VALUES ('interview', is_si), ('chosen', is_rc), ('start', is_start)) s(step, reached)
)
SELECT tier AS job_tier, step, count(expected) AS self_serve_pairs,
       count(*) - count(expected) AS uncompared_pairs,
       avg(reached) FILTER (expected IS NOT NULL) AS self_serve_rate,
       avg(expected) AS other_rate, self_serve_rate - other_rate AS uplift
FROM compared
WHERE self_serve
GROUP BY tier, step
