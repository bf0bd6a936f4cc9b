WITH earlier AS (
    WITH run_dates AS (SELECT DATE '2025-06-15' AS run_date), single_month AS (SELECT 202406 AS mth_id)
    FROM ({year_and_month_income})
), later AS (
    WITH run_dates AS (SELECT DATE '2025-07-15' AS run_date), single_month AS (SELECT 202506 AS mth_id)
    FROM ({year_and_month_income})
), compared AS (
    SELECT login, component,
           CASE WHEN o.login IS NULL THEN 'joined' WHEN n.login IS NULL THEN 'left'
                WHEN o.main_currency IS DISTINCT FROM n.main_currency THEN 'currency_changed'
                ELSE 'continuing' END AS status,
           o.main_currency AS old_currency, n.main_currency AS new_currency, coalesce(o.eff, 0) AS old_amount,
           coalesce(o.cal, 0) AS rolled_off, coalesce(n.cal, 0) AS rolled_in, coalesce(n.eff, 0) AS new_amount
    FROM earlier o FULL JOIN later n USING (login, component)
)
SELECT * EXCLUDE (new_amount), (new_amount - old_amount - rolled_in + rolled_off)::DECIMAL(20,2) AS restated, new_amount
FROM compared
WHERE (old_amount, rolled_off, rolled_in, new_amount) <> (0, 0, 0, 0)
