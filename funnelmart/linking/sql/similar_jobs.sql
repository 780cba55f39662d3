-- Jobs with at least three candidates and a Jaccard similarity of at least one half.
-- uses: candidacies
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS size FROM candidacies QUALIFY size >= 3
)
SELECT a.job_id AS job_a, b.job_id AS job_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM sized a
JOIN sized b ON b.developer_id = a.developer_id AND a.job_id < b.job_id
GROUP BY a.job_id, b.job_id, a.size, b.size
HAVING similarity >= 0.5
