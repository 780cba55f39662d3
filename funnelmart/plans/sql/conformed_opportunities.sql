-- Live opportunities under their reporting names, with the account's name.
-- uses: live_opportunities
SELECT o.id AS opportunityid, o.accountid, a.name AS account, o.name AS opportunity_name,
       o.name__c AS developer_name,
       a.name || ' - ' || o.name || ' - ' || o.name__c AS opportunity_address,
       o.stagename AS curr_stage, o.lost_stage__c AS lost_stage,
       o.createddate AS opportunity_created_date, o.closedate AS sales_close_date,
       o.project_start_date__c AS project_start_date, o.date_lost__c AS lost_or_closed_date,
       o.matching_system_job_link__c AS ms_job_link,
       o.matching_system_developer_link__c AS ms_dev_link,
       o.opp_lost_reason__c AS lost_reason,
       o.opp_lost_reason_elaboration__c AS lost_reason_elaboration,
       o.aborted_reason__c AS aborted_reason,
       o.aborted_reason_elaboration__c AS aborted_reason_elaboration,
       o.vertical_eng_leader__c, o.isdeleted
FROM live_opportunities o
LEFT JOIN accounts a ON a.id = o.accountid
