-- Jobs and spellings per lower-cased company name.
SELECT lower(company) AS company_lower, count(*) AS jobs, count(DISTINCT company) AS spellings
FROM jobs
GROUP BY company_lower
