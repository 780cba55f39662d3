-- Each job link with its first digits.
-- uses: conformed_opportunities
SELECT opportunityid, ms_job_link, nullif(regexp_extract(ms_job_link, '[0-9]+'), '') AS digits
FROM conformed_opportunities
