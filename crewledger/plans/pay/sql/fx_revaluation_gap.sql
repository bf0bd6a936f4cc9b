-- uses: daily_variable_pay, held_assignments, highest_daily_rates
WITH rates AS (
    SELECT from_currency_id AS currency_id, to_currency_id AS main_currency, legal_entity_convert_type AS rate_type,
           conversion_day AS day, rate
    FROM highest_daily_rates WHERE rate IS NOT NULL
)
SELECT year(payment_day_dt)::INT AS year_id, currency_id, main_currency, rate_type,
       sum(p.amount)::DECIMAL(28,2) AS amount,
       round(sum(p.amount::DECIMAL(22,2) * report.rate), 2)::DECIMAL(28,2) AS at_report_rate,
       round(sum(p.amount::DECIMAL(22,2) * paid.rate), 2)::DECIMAL(28,2) AS at_payment_rate,
       (at_report_rate - at_payment_rate)::DECIMAL(28,2) AS gap
FROM (SELECT *, payment_day_dt AS day FROM daily_variable_pay) p
JOIN held_assignments USING (assignment_id)
JOIN rates paid USING (currency_id, main_currency, rate_type, day)
JOIN (FROM rates WHERE day = DATE '2025-06-30') report USING (currency_id, main_currency, rate_type)
WHERE p.amount IS NOT NULL AND currency_id <> main_currency
GROUP BY 1, 2, 3, 4
