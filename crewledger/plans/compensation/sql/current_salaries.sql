-- uses: current_salary_rows
SELECT login, main_rep_currency_id AS main_asg_currency,
       round(sum(universal_salary_amount::DECIMAL(20,2) * coalesce(conversion_rate, 1)), 2)::DECIMAL(18,2) AS salary
FROM current_salary_rows
GROUP BY ALL
