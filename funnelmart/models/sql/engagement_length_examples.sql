-- The rows, split and observed lengths of the engagement length model.
-- uses: engagement_intervals
SELECT opportunityid, if(start_date < TIMESTAMP '2024-01-01', 'train', 'test') AS split,
       (end_date <= TIMESTAMP '2025-01-01') IS TRUE AS ended,
       (epoch_us(if(ended, end_date, TIMESTAMP '2025-01-01')) - epoch_us(start_date)) / 8.64e10
           AS observed_days
FROM engagement_intervals
WHERE start_date < TIMESTAMP '2025-01-01' AND (end_date IS NULL OR end_date > start_date)
