-- Each outcome with the client's requests for that developer on other jobs in the 180 days before.
-- uses: pair_outcomes, eligible_requests
SELECT o.job_id, o.dev_id, o.chosen_date, r.ssir_id, r.ssir_date
FROM pair_outcomes o
LEFT JOIN eligible_requests r
       ON r.company_lower = o.account_lower AND r.developer_id = o.dev_id AND r.job_id <> o.job_id
      AND r.ssir_date < o.chosen_date AND o.chosen_date < r.ssir_date + INTERVAL 181 DAY
