-- uses: clock, daily_variable_pay, held_assignments, usable_rates
SELECT login, payment_day_dt AS pay_date, category, amount::DECIMAL(22,2) * rate AS amount
FROM daily_variable_pay
JOIN held_assignments USING (assignment_id)
JOIN usable_rates USING (currency_id, main_currency, rate_type)
WHERE (SELECT report_date FROM clock) BETWEEN valid_from AND valid_to
