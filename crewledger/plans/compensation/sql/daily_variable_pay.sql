-- uses: clock, named_payments, pay_categories
SELECT assignment_id, payment_day_dt, category, currency_id, count(*) AS payment_count,
       sum(amount)::DECIMAL(18,2) AS amount
FROM named_payments JOIN pay_categories USING (element_name)
WHERE element_group_name_ru = 'Budgetary Control Bonus' AND tax <> 'A' AND assignment_id IS NOT NULL
  AND payment_day_dt BETWEEN (SELECT horizon_start FROM clock) AND (SELECT report_date FROM clock)
GROUP BY ALL
