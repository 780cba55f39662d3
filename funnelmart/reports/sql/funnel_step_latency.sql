-- Hours between funnel steps per channel.
-- uses: distinct_pairs
WITH waits AS (
    SELECT channel, step, (epoch_us(later) - epoch_us(earlier)) / 3.6e9 AS hours
    FROM distinct_pairs,
         LATERAL (VALUES ('serve', mjm_create_ts, serve_date), ('interview', serve_date, si_date),
                         ('chosen', si_date, chosen_date), ('signed', chosen_date, signed_date),
                         ('trial', signed_date, trial_date)) AS s(step, earlier, later)
    WHERE hours IS NOT NULL
), sorted AS (
    SELECT channel, step, count(*) FILTER (hours >= 0) AS pairs,
           count(*) FILTER (hours < 0) AS backward,
           list(hours ORDER BY hours) FILTER (hours >= 0) AS forward
    FROM waits
    GROUP BY channel, step
)
SELECT channel, step, pairs, backward, list_avg(forward) AS mean_hours,
       forward[(pairs + 1) // 2] AS p50_hours, forward[(9 * pairs + 9) // 10] AS p90_hours
FROM sorted
