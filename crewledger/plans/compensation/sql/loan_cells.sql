-- uses: loan_register, main_assignment_profiles, usable_rates, window_months
-- Decimal division gives a double here, so the division by 0.87 is rounded in whole numbers.
WITH net AS (
    SELECT l.login, kind AS measure, suffix,
           (sum(loan_amount::DECIMAL(22,2) * rate)::DECIMAL(27,10) * 10000000000)::HUGEINT AS units
    FROM loan_register l
    LEFT JOIN main_assignment_profiles p USING (login)
    LEFT JOIN usable_rates r ON r.currency_id = l.currency_id AND r.main_currency = p.main_currency
                            AND r.rate_type = p.rate_type AND income_date BETWEEN valid_from AND valid_to
    LEFT JOIN window_months ON mth_id = strftime(income_date, '%Y%m')::INT AND NOT (kind = 'retention' AND year_nr = 0)
    GROUP BY ALL
)
SELECT login, measure, suffix,
       ((sign(units) * ((abs(units) + 43500000) // 87000000))::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) AS total
FROM net
