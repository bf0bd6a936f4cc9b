-- uses: clock, current_salary_rows
SELECT assignment_id, universal_salary_amount AS asg_salary, rep_currency_id AS asg_currency,
       rep_salary_rate AS asg_rate
FROM current_salary_rows
JOIN (SELECT DISTINCT assignment_id, rep_salary_rate FROM assignments
      WHERE (SELECT report_date FROM clock) BETWEEN effective_start_date AND effective_end_date) USING (assignment_id)
