-- Opportunities that bill more than their job's limit at their creation.
-- uses: live_opportunities, opportunity_link_ids
SELECT k.opportunityid, k.job_id, o.customer_bill_rate__c AS bill_rate,
       CASE WHEN count(time_changed) = 0 THEN j.max_acceptable_rate
            WHEN min(time_changed) > o.createddate
            THEN try_cast(first(old_value ORDER BY time_changed, old_value NULLS FIRST) AS DOUBLE)
            ELSE try_cast(last(new_value ORDER BY time_changed, new_value NULLS FIRST)
                              FILTER (time_changed <= o.createddate) AS DOUBLE)
       END AS rate_limit
FROM live_opportunities o
JOIN opportunity_link_ids k ON k.opportunityid = o.id
JOIN jobs j ON j.id = k.job_id
LEFT JOIN job_changes c
       ON c.table_id = j.id AND c.changed_table = 'ms2_job'
      AND c.changed_column = 'maxAcceptableRate' AND c.time_changed IS NOT NULL
WHERE o.createddate IS NOT NULL
GROUP BY k.opportunityid, k.job_id, bill_rate, o.createddate, j.max_acceptable_rate
HAVING isfinite(bill_rate) AND bill_rate > rate_limit
