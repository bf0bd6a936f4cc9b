-- uses: accounting_months, headcount_deltas, person_month_profiles
SELECT d.period_name, d.party_id,
       CASE WHEN n.party_id IS NULL THEN 'termination'
            WHEN b.party_id IS NULL THEN 'hire'
            WHEN b.is_intern > 0 AND n.is_intern = 0 THEN 'intern_to_staff'
            WHEN b.is_intern = 0 AND n.is_intern > 0 THEN 'staff_to_intern'
            WHEN b.is_maternity = 0 AND n.is_maternity > 0 THEN 'leave_start'
            WHEN b.is_maternity > 0 AND n.is_maternity = 0 THEN 'leave_return'
            WHEN b.is_outstaff > 0 AND n.is_outstaff = 0 THEN 'outstaff_to_staff'
            WHEN b.is_outstaff = 0 AND n.is_outstaff > 0 THEN 'staff_to_outstaff'
            WHEN b.headcount <> n.headcount THEN 'headcount_change'
            WHEN b.budget_positions = n.budget_positions THEN 'transfer_with_budget'
            ELSE 'transfer_without_budget' END AS cause,
       d.net_delta
FROM (SELECT period_name, party_id, sum(delta)::DECIMAL(22,4) AS net_delta
      FROM headcount_deltas WHERE party_id IS NOT NULL
      GROUP BY ALL HAVING bool_or(delta <> 0)) d
JOIN accounting_months m ON m.period_name = d.period_name
LEFT JOIN person_month_profiles n ON n.party_id = d.party_id AND n.period_name = d.period_name
LEFT JOIN person_month_profiles b ON b.party_id = d.party_id AND b.period_name = m.prev_period_name
