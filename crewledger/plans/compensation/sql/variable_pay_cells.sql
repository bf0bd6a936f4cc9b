-- uses: converted_variable_pay, window_months
SELECT login, category AS measure, suffix, round(sum(amount), 2)::DECIMAL(18,2) AS total
FROM converted_variable_pay LEFT JOIN window_months ON mth_id = strftime(pay_date, '%Y%m')::INT
GROUP BY ALL
