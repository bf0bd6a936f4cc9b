-- uses: converted_payments, active_reviews
SELECT login, pay_date, category, coalesce(sum(amount), 0)::DECIMAL(28,10) AS amount
FROM (FROM converted_payments
      UNION ALL
      SELECT login, look_date, 'bonus', cash_bonus FROM active_reviews
      WHERE login IS NOT NULL AND cash_bonus IS NOT NULL)
GROUP BY ALL
