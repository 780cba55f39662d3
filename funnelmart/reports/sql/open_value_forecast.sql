-- Open opportunities weighted by their stage's chance to win.
-- uses: conformed_opportunities, excluded_opportunities, opportunity_scores, opportunity_labels
-- uses: stage_win_probability
SELECT l.account_tier, date_trunc('month', sales_close_date)::DATE AS close_month,
       count(*) AS open_opportunities, sum(best) AS open_value,
       sum(coalesce(win_probability, 0)) AS expected_starts,
       sum(coalesce(win_probability, 0) * best) AS expected_value
FROM conformed_opportunities o
JOIN opportunity_labels l USING (opportunityid)
JOIN (SELECT opportunityid, coalesce(max(value), 0) AS best
      FROM opportunity_scores
      GROUP BY opportunityid) USING (opportunityid)
ANTI JOIN excluded_opportunities USING (opportunityid)
LEFT JOIN stage_win_probability w ON w.account_tier = l.account_tier AND w.stage = o.curr_stage
WHERE curr_stage NOT IN ('Paying Customer', 'Project Successfully Completed', 'Lost',
                         'Project Aborted')
GROUP BY l.account_tier, close_month
