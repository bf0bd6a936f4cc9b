-- uses: named_payments, pay_categories, held_assignments, usable_rates
WITH convertible AS (
    SELECT assignment_id, currency_id FROM held_assignments JOIN usable_rates USING (main_currency, rate_type)
    WHERE DATE '2025-06-30' BETWEEN valid_from AND valid_to
), judged AS (
    SELECT *, CASE
        WHEN element_group_name_ru IS DISTINCT FROM 'Budgetary Control Bonus' THEN 'other_group'
        WHEN tax IS NULL OR tax = 'A' THEN 'tax'
        WHEN payment_day_dt IS NULL OR payment_day_dt NOT BETWEEN DATE '2021-07-01' AND DATE '2025-06-30'
             THEN 'outside_horizon'
        WHEN NOT EXISTS (FROM pay_categories c WHERE c.element_name = p.element_name) THEN 'unmapped_element'
        WHEN NOT EXISTS (FROM held_assignments h WHERE h.assignment_id = p.assignment_id) THEN 'no_owner'
        WHEN NOT EXISTS (FROM convertible c WHERE c.assignment_id = p.assignment_id AND c.currency_id = p.currency_id)
             THEN 'no_rate'
        ELSE 'counted' END AS outcome
    FROM named_payments p
)
SELECT outcome, currency_id, count(*) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount
FROM judged
GROUP BY ALL
