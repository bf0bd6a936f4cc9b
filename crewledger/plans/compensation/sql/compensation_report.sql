-- uses: assignment_roster, assignment_salaries, current_salaries, salary_window_sums, variable_pay_window_sums
-- uses: loan_window_sums, vesting_window_sums, income_window_sums
SELECT login, assignment_id, assignment_number, asg_salary, asg_currency, DATE '2025-06-30' AS report_date, asg_rate,
       asg_legal_entity_name, asg_job_name, asg_contract_number, main_asg_flag, person_id, party_id, salary,
       main_asg_currency,
       coalesce(COLUMNS('^(salary|bonus|piecerate|other|signup2?|retention)_.*'), 0)::DECIMAL(18,2) AS '\0',
       vest_legal_entity_name,
       coalesce(COLUMNS('^(vest|income)_.*_sum_.*'), 0)::DECIMAL(18,2) AS '\0',
       DATE '2025-07-01' AS scal_01, DATE '2025-01-01' AS scal_1, DATE '2024-01-01' AS scal_2,
       DATE '2023-01-01' AS scal_3, DATE '2022-01-01' AS scal_4,
       DATE '2025-07-01' AS seff_beg_01, DATE '2024-07-01' AS seff_beg_1, DATE '2023-07-01' AS seff_beg_2,
       DATE '2022-07-01' AS seff_beg_3, DATE '2021-07-01' AS seff_beg_4,
       DATE '2026-06-30' AS seff_end_01, DATE '2025-06-30' AS seff_end_1, DATE '2024-06-30' AS seff_end_2,
       DATE '2023-06-30' AS seff_end_3, DATE '2022-06-30' AS seff_end_4
FROM assignment_roster
LEFT JOIN assignment_salaries USING (assignment_id)
LEFT JOIN current_salaries USING (login)
LEFT JOIN salary_window_sums USING (login)
LEFT JOIN variable_pay_window_sums USING (login)
LEFT JOIN loan_window_sums USING (login)
LEFT JOIN vesting_window_sums USING (login)
LEFT JOIN income_window_sums USING (login)
