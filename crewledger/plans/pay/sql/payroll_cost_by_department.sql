WITH charged AS (
    SELECT strftime(payment_day_dt, '%Y%m')::INT AS mth_id,
           (SELECT department_id FROM assignments a
            WHERE a.assignment_id = p.assignment_id
              AND payment_day_dt BETWEEN effective_start_date AND effective_end_date
            ORDER BY effective_start_date DESC, department_id NULLS LAST LIMIT 1) AS department_id,
           amount::DECIMAL(22,2) * if(currency_id = 'RUB', 1::DECIMAL(15,8), (
               SELECT max(rate) FROM fx_rates
               WHERE from_currency_id = currency_id AND to_currency_id = 'RUB'
                    AND legal_entity_convert_type = 'Курс ЦБ РФ'
                 AND payment_day_dt BETWEEN conversion_day AND conversion_day_to)) AS roubles
    FROM payments p
    WHERE payment_day_dt IS NOT NULL AND amount IS NOT NULL
)
SELECT mth_id, department_id, count(*) AS payment_count, count(*) - count(roubles) AS unconverted_count,
       round(coalesce(sum(roubles), 0), 2)::DECIMAL(28,2) AS cost
FROM charged
GROUP BY ALL
