-- uses: daily_variable_pay
SELECT *, (sum(day_amount) OVER last_year)::DECIMAL(28,2) AS trailing_amount, count(*) OVER last_year AS paid_days
FROM (SELECT assignment_id, currency_id, payment_day_dt, coalesce(sum(amount), 0)::DECIMAL(28,2) AS day_amount
      FROM daily_variable_pay WHERE currency_id IS NOT NULL GROUP BY ALL)
WINDOW last_year AS (PARTITION BY assignment_id, currency_id ORDER BY payment_day_dt RANGE INTERVAL 364 DAY PRECEDING)
