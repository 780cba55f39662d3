-- PageRank of developers after 20 iterations over all nodes.
-- uses: candidacies
WITH RECURSIVE arcs AS (
    SELECT 'job' AS kind, job_id AS id, 'developer' AS to_kind, developer_id AS to_id
    FROM candidacies
    UNION ALL
    SELECT 'developer', developer_id, 'job', job_id FROM candidacies
), nodes AS (
    SELECT kind, id, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY kind, id
), ranks AS (
    SELECT 0 AS step, kind, id, degree, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, to_kind, to_id, count(*), n,
           0.15::DOUBLE / n + 0.85::DOUBLE * sum(score / degree)
    FROM ranks
    JOIN arcs USING (kind, id)
    WHERE step < 20
    GROUP BY step, to_kind, to_id, n
)
SELECT id AS developer_id, degree AS jobs, score
FROM ranks
WHERE step = 20 AND kind = 'developer'
