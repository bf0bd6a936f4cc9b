-- uses: monthly_salary_forecast, window_months
SELECT login, 'salary' AS measure, suffix, sum(salary)::DECIMAL(18,2) AS total
FROM monthly_salary_forecast LEFT JOIN window_months USING (mth_id)
GROUP BY ALL
