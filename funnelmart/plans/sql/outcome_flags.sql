-- Outcome flags, 14-day conversion and engagement length as of 2025-01-01.
-- uses: lifecycle_dates, conformed_opportunities
SELECT opportunityid,
       (complete_date IS NOT NULL)::BIGINT AS is_complete,
       (start_date IS NOT NULL)::BIGINT AS starts,
       (trial_date IS NOT NULL)::BIGINT AS trials,
       (signed_date IS NOT NULL)::BIGINT AS is_signed,
       ((chosen_date < opportunity_created_date + INTERVAL 360 HOUR) IS TRUE)::BIGINT
           AS d14_resource_chosen,
       (chosen_date IS NOT NULL)::BIGINT AS resource_chosen,
       (lost_date IS NOT NULL)::BIGINT AS is_lost,
       is_lost * starts AS is_fire,
       is_lost * trials * (1 - starts) AS is_trial_fail,
       if(starts = 1,
          date_sub('day', trial_date, coalesce(complete_date, lost_date, TIMESTAMP '2025-01-01')),
          NULL) AS engagement_days
FROM lifecycle_dates
JOIN conformed_opportunities USING (opportunityid)
