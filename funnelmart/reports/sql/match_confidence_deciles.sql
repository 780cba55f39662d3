-- Interview rates by decile of the matcher's confidence.
-- uses: match_status_log
WITH ranked AS (
    SELECT confidence, id IN (SELECT table_id FROM match_status_log WHERE is_interview) AS hit,
           1 + 10 * (rank() OVER (ORDER BY confidence DESC) - 1) // count(*) OVER () AS decile
    FROM job_matches
    WHERE is_deleted = 0 AND confidence BETWEEN 0 AND 1
), deciles AS (
    SELECT decile, count(*) AS matches, count(*) FILTER (hit) AS interviewed,
           min(confidence) AS min_confidence, max(confidence) AS max_confidence
    FROM ranked
    GROUP BY decile
)
SELECT *, interviewed / matches AS interview_rate,
       sum(interviewed) OVER (ORDER BY decile) / nullif(sum(interviewed) OVER (), 0) AS captured
FROM deciles
