-- uses: active_assignments, current_salary_rows
SELECT DISTINCT assignment_id, job_id, grade_id, rep_salary_rate, rep_currency_id AS currency_id,
       universal_salary_amount,
                universal_salary_amount / rep_salary_rate AS full_time_salary
FROM active_assignments JOIN current_salary_rows USING (assignment_id)
WHERE rep_salary_rate > 0 AND universal_salary_amount > 0 AND rep_currency_id IS NOT NULL
