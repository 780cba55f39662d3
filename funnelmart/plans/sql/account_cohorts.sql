-- New or existing business, by the account's first trial.
-- uses: lifecycle_dates, conformed_opportunities
SELECT opportunityid, accountid,
       if(accountid IS NULL, NULL, min(trial_date) OVER same_account) AS account_first_trial,
       if(accountid IS NULL, NULL, min(opportunity_created_date) OVER same_account)
           AS account_first_created,
       if(opportunity_created_date::DATE > account_first_trial::DATE, 'existing', 'new')
           AS client_type,
       date_trunc('month', opportunity_created_date)::DATE AS creation_month
FROM conformed_opportunities
JOIN lifecycle_dates USING (opportunityid)
WINDOW same_account AS (PARTITION BY accountid)
