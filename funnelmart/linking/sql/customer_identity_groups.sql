-- Each account's customer: all accounts that it reaches through shared names and jobs.
WITH RECURSIVE traits AS (
    SELECT id, 'name ' || nullif(lower(trim(name, ' ')), '') AS trait FROM accounts
    UNION
    SELECT a.id, 'job ' || j.id
    FROM opportunities o
    JOIN accounts a ON a.id = o.accountid
    JOIN jobs j
      ON j.id = try_cast(regexp_extract(o.matching_system_job_link__c, '[0-9]+') AS BIGINT)
    WHERE NOT o.isdeleted
), reach AS (
    SELECT id AS accountid, id FROM accounts
    UNION
    SELECT r.accountid, b.id FROM reach r JOIN traits a ON a.id = r.id JOIN traits b USING (trait)
)
SELECT accountid, min(id) AS customer_id, count(*) AS customer_accounts
FROM reach
GROUP BY accountid
