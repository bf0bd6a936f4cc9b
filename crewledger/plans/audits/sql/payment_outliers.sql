-- uses: named_payments
WITH medians AS (
    SELECT element_name, currency_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM named_payments WHERE amount IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 30
), measured AS (
    SELECT *, abs(amount::DECIMAL(19,2) - median_amount)::DECIMAL(19,2) AS deviation
    FROM named_payments JOIN medians USING (element_name, currency_id) WHERE amount IS NOT NULL
)
SELECT element_name, currency_id, assignment_id, payment_day_dt, amount, median_amount, median_deviation
FROM measured
JOIN (SELECT element_name, currency_id, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS median_deviation
      FROM measured GROUP BY ALL) USING (element_name, currency_id)
WHERE median_deviation > 0 AND deviation > 20 * median_deviation
