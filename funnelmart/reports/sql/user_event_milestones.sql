-- Each user's first signup, first move into purchase and last error.
SELECT user_id,
       first(ts ORDER BY ts NULLS FIRST) FILTER (event_type = 'signup') AS first_signup,
       first(ts ORDER BY ts NULLS FIRST) FILTER (event_type = 'purchase' AND prior <> 'purchase')
           AS first_purchase,
       max(ts) FILTER (event_type = 'error') AS last_error,
       date_sub('day', first_signup, first_purchase) AS days_to_purchase,
       ((days_to_purchase <= 14) IS TRUE)::BIGINT AS converted_14d
FROM (SELECT *, lag(event_type) OVER (PARTITION BY user_id
                                      ORDER BY ts NULLS FIRST, event_type NULLS FIRST) AS prior
      FROM events
      WHERE user_id IS NOT NULL)
GROUP BY user_id
