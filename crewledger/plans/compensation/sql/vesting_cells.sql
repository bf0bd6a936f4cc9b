-- uses: daily_vesting_values, main_assignment_profiles, usable_rates, window_months
SELECT login, vest_legal_entity_name, suffix, round(sum(amount * rate), 2)::DECIMAL(18,2) AS total
FROM (SELECT *, grant_currency AS currency_id, strftime(schedule_date, '%Y%m')::INT AS mth_id FROM daily_vesting_values)
JOIN main_assignment_profiles USING (login)
JOIN usable_rates USING (currency_id, main_currency, rate_type)
LEFT JOIN window_months USING (mth_id)
WHERE schedule_date BETWEEN valid_from AND valid_to
GROUP BY ALL
