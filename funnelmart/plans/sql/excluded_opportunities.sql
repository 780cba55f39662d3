-- House, test and nameless opportunities with the first rule that catches each.
-- uses: conformed_opportunities
SELECT opportunityid, account, opportunity_name,
       CASE WHEN account IS NULL THEN 'no_account_name'
            WHEN contains(lower(account), 'ourfirm') THEN 'house_account'
            WHEN contains(lower(account), 'test') THEN 'test_account'
            WHEN opportunity_name IS NULL THEN 'no_name'
            WHEN contains(lower(opportunity_name), 'ourfirm') THEN 'house_name'
       END AS reason
FROM conformed_opportunities
WHERE reason IS NOT NULL
