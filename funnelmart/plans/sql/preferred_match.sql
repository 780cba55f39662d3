-- One live match per pair: self-serve first, then the earliest.
SELECT DISTINCT ON (job_id, developer_id)
       job_id, developer_id, id AS match_id, created_ts, source, confidence
FROM job_matches
WHERE is_deleted = 0
ORDER BY source IS DISTINCT FROM 'self-serve', created_ts NULLS FIRST, id
