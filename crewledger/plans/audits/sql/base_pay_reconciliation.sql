WITH entries AS (
    SELECT assignment_id, mth_id, 'earned' AS side, salary_amount AS amount, main_rep_currency_id AS currency_id
    FROM salary_details
    UNION ALL
    SELECT assignment_id, strftime(payment_day_dt, '%Y%m')::INT, 'paid', amount, currency_id
    FROM payments WHERE element_group_name_ru = 'Base Pay'
), months AS (
    SELECT strftime(first_day, '%Y%m')::INT AS mth_id, last_day(first_day) AS month_end
    FROM generate_series(DATE '2021-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS series(first_day)
), rates AS (
    SELECT mth_id, from_currency_id AS currency_id, max(rate) AS rate
    FROM months JOIN fx_rates ON month_end BETWEEN conversion_day AND conversion_day_to
    WHERE to_currency_id = 'RUB' AND legal_entity_convert_type = 'Курс ЦБ РФ' GROUP BY ALL
), converted AS (
    SELECT *, amount::DECIMAL(22,2) * if(currency_id = 'RUB', 1.0, rate) AS roubles
    FROM entries SEMI JOIN months USING (mth_id) LEFT JOIN rates USING (mth_id, currency_id)
    WHERE assignment_id IS NOT NULL AND amount IS NOT NULL
), sides AS (
    SELECT assignment_id, mth_id,
           if(bool_or(side = 'earned' AND roubles IS NULL), NULL,
              round(sum(if(side = 'earned', roubles, 0)), 2))::DECIMAL(28,2) AS earned,
           if(bool_or(side = 'paid' AND roubles IS NULL), NULL,
              round(sum(if(side = 'paid', roubles, 0)), 2))::DECIMAL(28,2) AS paid
    FROM converted GROUP BY assignment_id, mth_id
)
SELECT *, CASE WHEN earned IS NULL OR paid IS NULL THEN 'unconverted'
               WHEN paid = 0 AND earned <> 0 THEN 'unpaid'
               WHEN earned = 0 AND paid <> 0 THEN 'unearned'
               WHEN abs(earned - paid) > abs(earned) * 0.1 THEN 'mismatch' END AS problem
FROM sides WHERE problem IS NOT NULL
