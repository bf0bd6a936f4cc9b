-- uses: total_income, main_assignment_profiles, named_payments, pay_categories, active_reviews
-- uses: highest_daily_rates, highest_daily_prices, vesting_events, loan_register
WITH profiles AS (
    SELECT DISTINCT ON (login) * FROM main_assignment_profiles
    ORDER BY login, main_assignment_id, main_currency, rate_type
), events AS (
    SELECT login, category AS measure, NULL AS issuer, payment_day_dt AS day, DATE '2025-06-30' AS rate_day,
           currency_id, amount::DECIMAL(28,12) AS amount
    FROM (SELECT DISTINCT * FROM named_payments)
    JOIN (SELECT element_name, arg_min(category, list_position(['bonus', 'other', 'piecerate'], category)) AS category
          FROM pay_categories GROUP BY element_name) USING (element_name)
    JOIN (SELECT DISTINCT login, assignment_id FROM assignments
          WHERE assignment_status_type_id <> 3) USING (assignment_id)
    WHERE element_group_name_ru = 'Budgetary Control Bonus' AND tax <> 'A'
    UNION ALL
    SELECT login, 'vest', vest_legal_entity_name, schedule_date, schedule_date, grant_currency,
           (units::DECIMAL(20,4) * greatest(coalesce(price, 0) - grant_price, 0))::DECIMAL(28,12)
    FROM vesting_events v LEFT JOIN highest_daily_prices p ON p.class_code = v.class_code AND p.day = v.schedule_date
    UNION ALL
    SELECT DISTINCT ON (login, loan_id) login, kind, NULL, income_date, income_date, currency_id, loan_amount
    FROM loan_register
), converted AS (
    SELECT login, measure, issuer, day, amount * if(currency_id = main_currency, 1::DECIMAL(15,8), rate) AS amount
    FROM events
    JOIN profiles USING (login)
    LEFT JOIN highest_daily_rates ON from_currency_id = currency_id AND to_currency_id = main_currency
                                 AND legal_entity_convert_type = rate_type AND conversion_day = rate_day
    UNION ALL
    SELECT login, 'bonus', NULL, look_date, cash_bonus FROM active_reviews
), exact AS (
    SELECT login, measure, sum(amount) AS total, (total::DECIMAL(27,10) * 10000000000)::HUGEINT AS units
    FROM converted WHERE day BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
    GROUP BY login, measure, issuer
), unrepeated_salaries AS (
    SELECT DISTINCT * FROM salary_details
), parts AS (
    SELECT login, CASE WHEN measure IN ('signup', 'signup2', 'retention')
                       THEN (sign(units) * ((abs(units) + 43500000) // 87000000))::DECIMAL(20,0) * 0.01
                       ELSE round(total, 2) END AS total
    FROM exact
    UNION ALL
    (WITH salary_details AS (FROM unrepeated_salaries) SELECT login, total FROM ({salary_cells})
          WHERE suffix = 'eff_sum_1')
)
SELECT login, income AS reported_income, coalesce(sum(total), 0)::DECIMAL(18,2) AS single_income,
       (income - single_income)::DECIMAL(18,2) AS difference
FROM total_income LEFT JOIN parts USING (login)
WHERE basis = 'eff' AND year_nr = 1
GROUP BY login, income
