-- The first run of digits in each pasted link.
-- uses: live_opportunities
SELECT id AS opportunityid,
       try_cast(regexp_extract(matching_system_job_link__c, '[0-9]+') AS BIGINT) AS job_id,
       try_cast(regexp_extract(matching_system_developer_link__c, '[0-9]+') AS BIGINT) AS dev_id
FROM live_opportunities
