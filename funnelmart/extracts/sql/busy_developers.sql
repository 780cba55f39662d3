-- Developers with more live matches than the average.
-- uses: live_matches
SELECT developer_id, count(*) AS matches
FROM live_matches
WHERE developer_id IS NOT NULL
GROUP BY developer_id
QUALIFY matches > avg(matches) OVER ()
