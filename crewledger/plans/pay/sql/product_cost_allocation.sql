-- uses: accepted_rows
WITH paid AS (
    SELECT assignment_id, strftime(payment_day_dt, '%Y%m')::INT AS mth_id, currency_id,
           (sum(amount) * 100)::HUGEINT AS cents
    FROM payments WHERE amount IS NOT NULL AND payment_day_dt IS NOT NULL GROUP BY ALL
), weights AS (
    SELECT assignment_id, mth_id, product_value, (sum(actual_headcount) * 10000)::HUGEINT AS weight
    FROM accepted_rows WHERE assignment_id <> 0 AND product_value IS NOT NULL AND actual_headcount > 0 GROUP BY ALL
), shares AS (
    SELECT *, abs(cents) * weight // total AS whole, abs(cents) * weight % total AS remainder
    FROM paid JOIN weights USING (assignment_id, mth_id)
    JOIN (SELECT assignment_id, mth_id, sum(weight) AS total FROM weights GROUP BY ALL) USING (assignment_id, mth_id)
), split AS (
    SELECT assignment_id, mth_id, currency_id, product_value,
           sign(cents) * (whole + (row_number() OVER (one_sum ORDER BY remainder DESC, product_value)
                                   <= abs(cents) - sum(whole) OVER one_sum)::INT) AS cents
    FROM shares WINDOW one_sum AS (PARTITION BY assignment_id, mth_id, currency_id)
    UNION ALL
    SELECT assignment_id, mth_id, currency_id, NULL, cents FROM paid ANTI JOIN weights USING (assignment_id, mth_id)
)
SELECT mth_id, product_value, currency_id, count(DISTINCT assignment_id) AS assignment_count,
       (sum(cents)::DECIMAL(30,0) * 0.01)::DECIMAL(28,2) AS cost
FROM split GROUP BY ALL
