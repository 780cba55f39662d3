-- The faulty raw opportunity rows with their faults.
SELECT id, createddate,
       concat_ws(',',
           if(createddate IS NULL, 'no_created_date', NULL),
           if(isdeleted IS NULL, 'no_deleted_flag', NULL),
           if(accountid IN (SELECT id FROM accounts), NULL, 'unknown_account'),
           if(job_digits IS NOT NULL AND try_cast(job_digits AS BIGINT) IS NULL,
              'bad_job_link', NULL),
           if(try_cast(job_digits AS BIGINT) IS NOT NULL
              AND try_cast(job_digits AS BIGINT) NOT IN (SELECT id FROM jobs), 'unknown_job', NULL),
           if(developer_digits IS NOT NULL AND try_cast(developer_digits AS BIGINT) IS NULL,
              'bad_developer_link', NULL),
           if(NOT regexp_full_match(vertical_eng_leader__c, '[0-9]{1,18}'), 'bad_leader', NULL),
           if(date_lost__c < project_start_date__c, 'ends_before_start', NULL)) AS faults
FROM (SELECT *, regexp_extract(matching_system_job_link__c, '[0-9]+') AS job_digits,
             regexp_extract(matching_system_developer_link__c, '[0-9]+') AS developer_digits
      FROM opportunities)
WHERE faults <> ''
