-- uses: assignment_roster, current_salary_rows
SELECT r.login, assignment_id AS main_assignment_id, s.rep_currency_id AS main_currency,
       coalesce(s.user_conversion_type, 'Курс ЦБ РФ') AS rate_type
FROM assignment_roster r JOIN current_salary_rows s USING (assignment_id)
WHERE r.main_asg_flag = 'Y'
