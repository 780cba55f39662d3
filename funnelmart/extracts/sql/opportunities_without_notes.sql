-- Raw opportunities without the developer's name and free text.
SELECT * EXCLUDE (name__c, opp_lost_reason_elaboration__c, aborted_reason_elaboration__c)
FROM opportunities
